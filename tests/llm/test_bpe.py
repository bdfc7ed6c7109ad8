import os
import random
from array import array

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterlake.llm.bpe import DEFAULT_RANKS, Tokenizer
from rosterlake.llm.pieces import SPLIT_PATTERN, character_classes, split_pieces
from rosterlake.llm.transducer import (
    StreamDecoder,
    Transducer,
    compile_merges,
    read_ranks,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

BYTES = [bytes([byte]) for byte in range(256)]


def build_encoding(
    tokens: list[bytes], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokens() -> list[bytes]:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))


def test_encoding_matches_tiktoken_and_round_trips(spark, tokens):
    rng = random.Random(6)
    reference = build_encoding(tokens)
    random_token_text = b"".join(rng.choices(tokens, k=20_000)).decode(errors="ignore")
    random_chars = (chr(rng.randrange(0xE000, 0x33500)) for _ in range(20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 5000),
        random_token_text,
        "'s ".join(random_chars),
    ]
    texts.append("<|endoftext|> it's  WE'LL 12345 \n\n  end  ")
    tokenizer = Tokenizer(spark)
    encoded = documents(spark, enumerate(texts * 2)).withColumn(
        "ids", tokenizer.encode("text")
    )
    result = encoded.select(
        "text", "ids", tokenizer.decode("ids"), tokenizer.round_trip("text")
    )
    rows = result.collect()
    assert len(rows) == 2 * len(texts)
    for text, ids, decoded, round_trip in rows:
        assert (
            (ids, decoded)
            == round_trip
            == (reference.encode_ordinary(text or ""), text or "")
        )
    assert documents(spark, []).select(tokenizer.encode("text")).collect() == []
    invalid_ids = F.lit([tokens.index(b"a"), None, -1, 10**6, tokens.index(b"\xe2")])
    null_ids = F.lit(None).cast("array<int>")
    decoded = spark.range(1).select(
        tokenizer.decode(invalid_ids), tokenizer.decode(null_ids)
    )
    assert tuple(decoded.first()) == ("a" + "\N{REPLACEMENT CHARACTER}" * 4, "")


def test_split_pieces_matches_regex():
    rng = random.Random(7)
    parts = [*"'' \n\t\x85\x1cstmdrevlSé1½!🏥", "  ", "'re", "'ll", "'ve"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(20_000)]
    pieces, offsets = split_pieces(
        [text.encode() for text in texts], character_classes()
    )
    actual = [piece.decode() for piece in pieces.to_pylist()]
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert actual[start:stop] == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("seed", range(20))
def test_random_merges_match_tiktoken_with_small_transition_table(seed):
    rng = random.Random(seed)
    tokens = BYTES.copy()
    vocab = [b"a", b"b", b"c"]
    for _ in range(80):
        merged = rng.choice(vocab) + rng.choice(vocab)
        if len(build_encoding(tokens).encode_ordinary(merged.decode())) == 2:
            tokens.append(merged)
            vocab.append(merged)
    transducer = Transducer(tokens, compile_merges(tokens), 50)
    reference = build_encoding(tokens)
    for _ in range(200):
        piece = b"".join(rng.choices(vocab, k=rng.randint(1, 12)))
        ids = array("i", transducer.encode(piece)).tolist()
        assert ids == reference.encode_ordinary(piece.decode())


def test_compile_merges_rejects_unreachable_token():
    with pytest.raises(ValueError, match="not a merge"):
        compile_merges([*BYTES, b"abc"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0x70, 0x104), max_size=6), max_size=5))
def test_streaming_decode_matches_batch_decode(chunks):
    tokens = [
        *BYTES,
        "é".encode(),
        b"a\xf0\x9f",
        b"\x8f\xa5b",
        b"\xed\xa0",
        b"\xe2\x82",
    ]
    decoder = StreamDecoder(tokens)
    streamed = (
        "".join(decoder.feed(ids).decode() for ids in chunks)
        + decoder.finish().decode()
    )
    assert streamed == b"".join(tokens[i] for ids in chunks for i in ids).decode(
        errors="replace"
    )
