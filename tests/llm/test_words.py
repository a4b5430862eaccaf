"""Token ids by way of words against those of the tokenizers library."""

from __future__ import annotations

import os

import pytest

from sediment.llm.words import PieceEncoder

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.fixture(params=TOKENIZERS)
def codec(request):
    return PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def test_ids_are_those_of_whole_texts(codec):
    texts = ["", " ", "one", "One two, two. two", " led by a space", "a  b", "a \n b", "line\nbreak it",
             "don't a|b İ| GEZİ. İ", "中文字 \x1c x", "w" * 100 + " " + "w" * 100]
    assert codec.encode(texts) == codec.encode_whole(texts)
    assert [codec.encode([t])[0] for t in texts] == codec.encode_whole(texts)
    assert codec.encode([]) == []


def test_texts_that_share_words_have_them_encoded_once(codec):
    words = [f"{a}{b}{c}" for a in "abcdefgh" for b in "aeiou" for c in "klmnp"]
    texts = [" ".join(["start", *words[i:], *words[:i]]) for i in range(len(words))]
    want = codec.encode_whole(texts)

    class Counting:
        sent = 0

        def encode_batch_fast(self, texts, **options):
            self.sent += sum(map(len, texts))
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer, codec.tokenizer = codec.tokenizer, Counting()
    assert codec.encode(texts) == want
    assert codec.tokenizer.sent < 3 * len(texts[0])
