"""Token ids of texts by way of the pieces between white space.

A byte-pair tokenizer never merges across the start of a run of white space, so the ids of a text
are those of its pieces in order. Texts repeat their words, so the words of many texts are
collected as Arrow columns and each different one is encoded once.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space with the text after it; a cut before white space is safe for every split pattern.
PIECE = re.compile(r"\s*\S+|\s+")
#: Characters that Python takes for white space and the tokenizers' patterns do not.
UNSURE = re.compile("[\x1c-\x1f]")
#: Marks after a letter are always a split of their own, so word and marks are looked up apart.
MARKS = ".,;:!?#$%&*"
#: How byte-level tokenizers write a space.
SPACE = "\u0120"
#: Characters of texts whose words are collected together, and words encoded in one call.
TOGETHER = 32 << 20
CALL = 1000


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character in which byte-level tokenizers write their tokens.

    Printable Latin-1 bytes are written as themselves, all others in order from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PieceEncoder:
    """Encodes texts with a tokenizer file; ids come as little-endian 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.bytes_of: list[bytes] = []
        # One token of each word tells where it ends, by a suffix, or else begins, by its space.
        self.suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.edge = np.array([t is not None and (
            t.endswith(self.suffix) if self.suffix else t.startswith(SPACE)) for t in tokens])

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, straight from the tokenizer."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def token_bytes(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens of a byte-level tokenizer stand for."""
        if not self.bytes_of:
            codes = byte_alphabet()
            tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
            self.bytes_of = [bytes(map(codes.__getitem__, t)) for t in tokens]
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, equal to those of :meth:`encode_whole`."""
        out: list[bytes] = []
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= TOGETHER or end == len(texts):
                out += self.encode_together(texts[start:end])
                start, size = end, 0
        return out

    def encode_together(self, texts: list[str]) -> list[bytes]:
        """Ids of texts whose words fit in memory at once."""
        cut = [text.partition(" ") for text in texts]
        firsts = self.encode_whole([first for first, _, _ in cut])
        words = pc.split_pattern(pa.array([rest if space else None for _, space, rest in cut],
                                          pa.string()), " ")
        coded = words.flatten().dictionary_encode()
        known, index = coded.dictionary, coded.indices
        # A space before more white space may belong to it: cut such texts only before whole runs.
        run = pc.or_(pc.equal(known, ""), pc.utf8_is_space(pc.utf8_slice_codeunits(known, 0, 1)))
        runs = np.concatenate([[0], np.cumsum(run.take(index).to_numpy(zero_copy_only=False))])
        _, places, data = self.encode_words(known).take(index).buffers()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(words), 0).to_numpy())
        starts = np.concatenate([[0], ends[:-1]])
        has_run = runs[ends] > runs[starts]
        places = np.frombuffer(places, "i4") if len(index) else np.zeros(1, "i4")
        data = memoryview(data or b"")
        out = []
        for text, first, a, b, slow in zip(texts, firsts, places[starts].tolist(),
                                           places[ends].tolist(), has_run, strict=True):
            if slow:
                pieces = [text] if UNSURE.search(text) else PIECE.findall(text)
                out.append(b"".join(self.encode_whole(pieces)))
            else:
                out.append(first + data[a:b])
        return out

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Ids of words with a space before them."""
        stems = pc.utf8_rtrim(words, characters=MARKS)
        # In lower case this letter ends in a dot of its own, which joins the marks after it.
        plain = pc.and_not(pc.utf8_is_alpha(stems), pc.ends_with(stems, "\u0130"))
        letters = stems.filter(plain).dictionary_encode()
        marks = pc.extract_regex(words.filter(plain), f"(?P<marks>[{re.escape(MARKS)}]*)$")
        marks = marks.field("marks").dictionary_encode()
        mark_ids = pa.array(self.encode_whole(marks.dictionary.to_pylist()), pa.binary())
        mixed = [f" {w}" for w in words.filter(pc.invert(plain)).to_pylist()]
        ids = pa.concat_arrays([
            pc.binary_join_element_wise(
                self.encode_letters(letters.dictionary.to_pylist()).take(letters.indices),
                mark_ids.take(marks.indices), pa.scalar(b"", pa.binary())),
            pa.array(self.encode_whole(mixed), pa.binary())])
        # Plain words come first in ``ids``, then the others, each in their order.
        is_mixed = ~plain.to_numpy(zero_copy_only=False)
        return ids.take(pa.array(np.argsort(np.argsort(is_mixed, kind="stable"))))

    def encode_letters(self, words: list[str]) -> pa.Array:
        """Ids of words of letters only with a space before them, from one call for many."""
        data, sizes = [], [np.zeros(1, "i8")]
        for at in range(0, len(words), CALL):
            some = [f" {w}" for w in words[at:at + CALL]]
            [found] = self.tokenizer.encode_batch_fast(["".join(some)], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            edges = np.flatnonzero(self.edge[ids])
            if len(edges) == len(some):
                sizes.append(np.diff(edges, prepend=-1) if self.suffix
                             else np.diff(edges, append=len(ids)))
                data.append(ids.tobytes())
            else:
                whole = self.encode_whole(some)
                sizes.append(np.array([len(i) // 4 for i in whole]))
                data += whole
        ends = (np.cumsum(np.concatenate(sizes)) * 4).astype("i4")
        return pa.Array.from_buffers(pa.binary(), len(words), [
            None, pa.py_buffer(ends), pa.py_buffer(b"".join(data))])


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder per tokenizer file and Python process, on that process's own core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(path)
