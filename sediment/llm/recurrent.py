"""A small gated recurrent network over word ids, in numpy.

Words are numbered by frequency and split evenly into classes. The network gives the probability
of the next word's class, times that of the word within its class. It learns by backpropagation
through windows of ``WINDOW`` words; the state goes on from one window to the next, and starts
anew with each text.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: Size of the state, classes, and words of a class.
STATE, CLASSES, MEMBERS = 16, 64, 64
#: Ids that stand for the end of a text and for all words without an id of their own.
END, RARE = 0, 1
#: Words between updates and texts read side by side while learning; texts scored side by side.
WINDOW, LANES, SCORED = 16, 512, 1024
RATE = 0.1
#: Words of one class whose scores are made together.
PART = 1024
#: How often a power series is squared to make an exponential.
SQUARED = 6

Weights = dict[str, np.ndarray]


def start_weights(counts: np.ndarray) -> Weights:
    """A network that knows the frequencies of its words, ``counts``, and nothing else yet."""
    random = np.random.default_rng(0)
    small = lambda *shape: random.normal(0, 0.1, shape).astype("f4")
    table = np.full(CLASSES * MEMBERS, 0.1)
    table[:len(counts)] += counts
    table = table.reshape(CLASSES, MEMBERS) / table.sum()
    return {"input": small(CLASSES * MEMBERS, 3 * STATE), "state": small(STATE, 3 * STATE),
            "class": small(STATE, CLASSES), "class_bias": np.log(table.sum(axis=1)).astype("f4"),
            "word": small(CLASSES, STATE, MEMBERS) * 0.1, "word_bias": np.log(table / table.sum(axis=1, keepdims=True)).astype("f4")}


def to_vector(weights: Weights) -> np.ndarray:
    """All weights in one row, in the order of their names."""
    return np.concatenate([weights[name].ravel() for name in sorted(weights)])


def from_vector(vector: np.ndarray, like: Weights) -> Weights:
    """The weights in ``vector``, in the shapes of ``like``."""
    names = sorted(like)
    parts = np.split(vector, np.cumsum([like[name].size for name in names])[:-1])
    return {name: part.reshape(like[name].shape).astype("f4")
            for name, part in zip(names, parts, strict=True)}


def _power(half: np.ndarray) -> np.ndarray:
    """The exponential of ``x``, times ``1.5 ** 2 ** SQUARED``, where ``half`` is (x / 2**SQUARED + 1) / 2.

    ``np.exp`` takes numbers one by one on some processors, while sums and products take several at
    once. So a power series, right to 1e-5 for the scores of a network, is squared a few times.
    """
    # (half**2 + 3/4)**2 + half is 3/2 of 1 + z + z**2/2 + z**3/6 + z**4/24 with z = 2 * half - 1.
    power = half * half
    power += 0.75
    power *= power
    power += half
    for _ in range(SQUARED):
        power *= power
    return power


def _sigmoid(x: np.ndarray) -> np.ndarray:
    half = x * (-0.5 / 2 ** SQUARED)
    half += 0.5
    # Beyond this the sigmoid is 1, but the series would turn.
    power = _power(np.maximum(half, 0, out=half))
    power += 1.5 ** 2 ** SQUARED
    return np.divide(1.5 ** 2 ** SQUARED, power, out=power)


def _step(weights: Weights, ids: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The state after reading ``ids``, and what led to it: gates, proposal and its inner part.

    All of them have a column for each of ``ids``, so that their parts lie together in memory.
    """
    given, held = weights["input"].take(ids, axis=0).T, weights["state"].T @ state
    held[:2 * STATE] += given[:2 * STATE]
    gates, inner = _sigmoid(held[:2 * STATE]), held[2 * STATE:]
    proposal = gates[STATE:] * inner
    proposal += given[2 * STATE:]
    np.tanh(proposal, out=proposal)
    after = state - proposal
    after *= gates[:STATE]
    after += proposal
    return after, gates, proposal, inner


def _layers(weights: np.ndarray) -> np.ndarray:
    """What :func:`_raised` multiplies states by, with a row for the 1 after each state."""
    # States are at most 1. Only a broken network has weights that pass the bound.
    reach = np.abs(weights).sum(axis=-2, keepdims=True)
    scaled = weights / (2 << SQUARED) * np.minimum(1, 60 / np.maximum(reach, 60))
    return np.concatenate([scaled, np.full_like(reach, 0.5)], axis=-2)


def _raised(states: np.ndarray, layer: np.ndarray) -> np.ndarray:
    """The exponential of what weights make of each state, times a constant."""
    return _power(states @ layer)


def _by_class(ids: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that puts the words of a class together, and parts of it that hold one class each.

    Parts are small enough for the scores of their words to stay in a processor's cache.
    """
    of = (ids // MEMBERS).astype("i2")
    order = np.argsort(of, kind="stable")
    cuts = np.searchsorted(of[order], np.arange(CLASSES + 1)).tolist()
    return order, [(c, slice(start, min(start + PART, cuts[c + 1])))
                   for c in range(CLASSES) for start in range(cuts[c], cuts[c + 1], PART)]


def _with_one(states: np.ndarray, order: np.ndarray) -> np.ndarray:
    """States in a new order, each with a 1 after it."""
    out = np.ones((len(order), STATE + 1), states.dtype)
    out[:, :STATE] = states.take(order, axis=0)
    return out


def _log_odds(weights: Weights, states: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each word, given the state before it."""
    order, classes = _by_class(ids)
    states, member = _with_one(states, order), CLASSES + ids[order] % MEMBERS
    chance = np.empty(len(ids), states.dtype)
    # All classes, and then the words of one.
    layers = np.concatenate([np.broadcast_to(
        _layers(weights["class"]), (CLASSES, STATE + 1, CLASSES)), _layers(weights["word"])], axis=2)
    class_share, word_share = np.exp(weights["class_bias"]), np.exp(weights["word_bias"])
    halves = np.zeros((CLASSES + MEMBERS, 2), states.dtype)
    halves[:CLASSES, 0] = class_share
    for c, part in classes:
        halves[CLASSES:, 1] = word_share[c]
        raised, own = _raised(states[part], layers[c]), member[part]
        total = raised @ halves
        chosen = raised.take(np.arange(0, raised.size, len(halves)) + own)
        chance[part] = (raised[:, c] * class_share[c] / total[:, 0]
                        * chosen * word_share[c].take(own - CLASSES) / total[:, 1])
    found = np.empty(len(ids))
    found[order] = np.log(np.maximum(chance, 1e-30))
    return found


def text_scores(weights: Weights, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each text, whose ids end with :data:`END`."""
    if not texts:
        return np.zeros(0)
    longest = np.argsort([-len(t) for t in texts], kind="stable")
    texts = [texts[i] for i in longest]
    sizes = np.array([len(t) for t in texts])
    ids, text = np.concatenate(texts), np.repeat(longest.astype("i4"), sizes)
    # Texts follow each other in lanes of about the same length; each starts with a new state.
    ends = np.cumsum(sizes)
    lane = (ends - sizes) * min(SCORED, len(texts)) // len(ids)
    starts = (ends - sizes)[np.flatnonzero(np.diff(lane, prepend=-1))]
    lengths = np.diff(starts, append=len(ids))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    scores = np.zeros(len(texts))
    state = np.zeros((STATE, len(starts)), weights["state"].dtype)
    last = np.full(len(starts), END)
    passed: list[tuple[np.ndarray, np.ndarray]] = []

    def add_up() -> None:
        states, at = (np.concatenate(part) for part in zip(*passed))
        found = _log_odds(weights, states, ids[at])
        scores[:] += np.bincount(text[at], found, minlength=len(texts)) / np.log(10)
        passed.clear()

    waiting = 0
    for i in range(lengths[0]):
        # Lanes are sorted by length, so those that go on come first.
        going = np.searchsorted(-lengths, -i)
        last = last[:going]
        state = _step(weights, last, state[:, :going] * (last != END))[0]
        at = starts[:going] + i
        passed.append((state.T, at))
        last = ids[at]
        waiting += going
        if waiting >= SCORED * WINDOW * 4:
            add_up()
            waiting = 0
    if passed:
        add_up()
    return scores


def learn(weights: Weights, streams: Iterable[np.ndarray]) -> int:
    """Update ``weights`` in place from ids of whole texts, one after the other; returns how many.

    The ids are read in ``LANES`` lanes side by side.
    """
    past = {name: np.full(w.shape, 1e-2, "f4") for name, w in weights.items()}
    total, left = 0, np.zeros(0, int)
    for ids in streams:
        left = np.concatenate([left, ids])
        while len(left) > LANES * WINDOW * 16:
            _learn_block(weights, past, left[:LANES * WINDOW * 16].reshape(LANES, -1))
            left = left[LANES * WINDOW * 16:]
        total += len(ids)
    if len(left) >= 2 * WINDOW:
        lanes = min(LANES, len(left) // (2 * WINDOW))
        _learn_block(weights, past, left[:len(left) // lanes * lanes].reshape(lanes, -1))
    return total


def _learn_block(weights: Weights, past: Weights, ids: np.ndarray) -> None:
    state = np.zeros((len(ids), STATE), "f4")
    last = np.full(len(ids), END)
    for start in range(0, ids.shape[1], WINDOW):
        window = ids[:, start:start + WINDOW].T
        before = np.concatenate([last[None], window[:-1]])
        last = window[-1]
        state = _learn_window(weights, past, before, window, state)


def _slopes(states: np.ndarray, wanted: np.ndarray, layer: np.ndarray, share: np.ndarray,
            steep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How the loss of choosing ``wanted`` goes with weights and bias, but for shares, and states.

    The loss goes with a score as its probability, less 1 for the wanted one. Shares and totals that
    make probabilities are applied to rows and columns of the products, not to each score.
    """
    wrong = _raised(states, layer)
    total = wrong @ share
    wrong.ravel()[np.arange(0, wrong.size, len(share)) + wanted] -= total / share.take(wanted)
    part = (1 / total)[:, None]
    pulled = wrong @ steep
    pulled *= part
    return (states * part).T @ wrong, pulled


def _learn_window(weights: Weights, past: Weights, before: np.ndarray, ids: np.ndarray,
                  state: np.ndarray) -> np.ndarray:
    """One step of learning to say ``ids`` after ``before`` (window, lanes); returns the state."""
    steps, state = [], state.T
    states = np.empty((*ids.shape, STATE), state.dtype)
    for t, read in enumerate(before):
        state = state * (read != END).astype(state.dtype)
        after, *kept = _step(weights, read, state)
        steps.append((state, *kept))
        states[t] = after.T
        state = after
    wanted = ids.ravel()
    order, classes = _by_class(wanted)
    flat, wanted = _with_one(states.reshape(-1, STATE), order), wanted[order]
    of, member = wanted // MEMBERS, wanted % MEMBERS
    everything = [(..., slice(i, i + PART)) for i in range(0, len(flat), PART)]
    pulled, grads = np.zeros((len(flat), STATE), flat.dtype), {}
    for name, at, parts in (("class", of, everything), ("word", member, classes)):
        layers, share = _layers(weights[name]), np.exp(weights[name + "_bias"])
        steep = (weights[name] * share[..., None, :]).swapaxes(-1, -2)
        slopes = np.zeros_like(layers)
        for c, part in parts:
            slope, more = _slopes(flat[part], at[part], layers[c], share[c], steep[c])
            slopes[c] += slope
            pulled[part] += more
        slopes *= share[..., None, :]
        grads |= {name: slopes[..., :STATE, :], name + "_bias": slopes[..., STATE, :]}
    pull = np.empty_like(pulled)
    pull[order] = pulled
    pull = pull.reshape(states.shape)

    back = np.zeros_like(state)
    given = np.empty((3 * STATE, *ids.shape), state.dtype)
    grads["state"] = np.zeros_like(weights["state"])
    for t in range(len(steps) - 1, -1, -1):
        old, gates, proposal, inner = steps[t]
        update, reset = gates[:STATE], gates[STATE:]
        back += pull[t].T
        slope = given[:, t]
        new = back * (1 - update) * (1 - proposal * proposal)
        slope[:STATE] = back * (old - proposal) * update * (1 - update)
        slope[2 * STATE:] = new * reset
        slope[STATE:2 * STATE] = slope[2 * STATE:] * inner * (1 - reset)
        grads["state"] += old @ slope.T
        back *= update
        back += weights["state"] @ slope
        back *= before[t] != END
        slope[2 * STATE:] = new
    read = before.ravel()
    there = np.bincount(read, minlength=CLASSES * MEMBERS) > 0
    words, read = np.flatnonzero(there), (np.cumsum(there) - 1)[read]
    sums = np.zeros((3 * STATE, len(words)), given.dtype)
    # Column by column, which numpy adds up faster than whole rows.
    for total, column in zip(sums, given.reshape(3 * STATE, -1)):
        np.add.at(total, read, column)
    scale = 1 / np.sqrt(len(wanted))
    for name, grad in [*grads.items(), ("input", sums.T)]:
        rows = words if name == "input" else slice(None)
        grad *= scale
        seen = past[name][rows] + grad * grad
        past[name][rows] = seen
        grad *= RATE
        grad /= np.sqrt(seen, out=seen)
        weights[name][rows] -= grad
    return state.T
