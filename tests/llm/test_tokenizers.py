"""Test token counting, encoding and decoding against the ``tokenizers`` library. The garbled texts are synthetic."""

import json
import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tillhouse.llm import bpe, token_counts
from tillhouse.llm.queries import COUNTING_TOKENIZER, ENCODING_TOKENIZER
from tillhouse.llm.vocabulary import Vocabulary, read_tokenizer

FRAGMENTS = [
    *"aaabelrstvmdAS'' ' \n\t\r.!=12½İΣßé漢😀\0\x1c\x85\N{NO-BREAK SPACE}\N{COMBINING ACUTE ACCENT}",
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|end",
        "</w>",
        "ing",
        "the",
    ),
]
LONG_TEXTS = [
    "a" * 20_001,
    "x" + "=" * 9_000,
    " " * 5_000 + "x",
    random_text(1, 6_000).replace(" ", ""),
    random_text(2, 20_000),
]

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, ENCODING_TOKENIZER]
)


@cache
def machines(name):
    vocabulary = Vocabulary(read_tokenizer(name))
    return (
        Tokenizer.from_str(read_tokenizer(name)),
        bpe.BpeCodec(vocabulary),
        token_counts.CountingTransducer(vocabulary),
    )


def reference_token_ids(name, text):
    return machines(name)[0].encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_tokenizer(name, texts):
    _, codec, transducer = machines(name)
    expected = [reference_token_ids(name, text) for text in texts]
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == expected
    assert transducer.count(pa.array(texts, pa.string())).to_pylist() == list(
        map(len, expected)
    )


@parametrize_tokenizers
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=6
    )
)
def test_edge_case_texts_match_reference_ids_and_counts(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@parametrize_tokenizers
def test_long_and_mixed_script_texts_match_reference_across_state_table_rebuilds(
    name, monkeypatch
):
    monkeypatch.setattr(token_counts, "MAX_STATES", 10)
    rng = random.Random(2)
    chars = [
        chr(code)
        for block in (range(0x530), range(0x900, 0x980), range(0x3000, 0x3100))
        for code in block
    ]
    for texts in (LONG_TEXTS, ["".join(rng.choices(chars, k=60)) for _ in range(200)]):
        assert_matches_reference_tokenizer(name, texts)


def test_column_functions_encode_count_and_decode_every_row(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|> again",
        "It's <|endoftext|> again",
        LONG_TEXTS[-1],
    ]
    encoding_json = read_tokenizer(ENCODING_TOKENIZER)
    counting_json = read_tokenizer(COUNTING_TOKENIZER)

    def tokenize(docs):
        round_trip_df = docs.withColumn("ids", bpe.round_trip("text", encoding_json))
        return round_trip_df.select(
            "ids.ids", "ids.decoded", token_counts.count_tokens("text", counting_json)
        )

    expected = [
        (
            reference_token_ids(ENCODING_TOKENIZER, text),
            text or "",
            len(reference_token_ids(COUNTING_TOKENIZER, text)),
        )
        for text in texts
    ]
    assert_rows_equal(tokenize(documents(spark, enumerate(texts))), expected)
    assert not tokenize(documents(spark, [])).collect()


def test_decode_replaces_invalid_utf8_and_skips_unknown_ids(spark):
    tokenizer_json = read_tokenizer(ENCODING_TOKENIZER)
    rng = random.Random(3)
    id_lists = [
        rng.choices(range(90, 260), k=12) + [50_256, 99_999] for _ in range(200)
    ]
    expected = [
        machines(ENCODING_TOKENIZER)[0].decode(ids, skip_special_tokens=False)
        for ids in id_lists
    ]
    ids_df = make_df(spark, zip([*id_lists, None, [], [None, -1, 0]]), "ids array<int>")
    assert_rows_equal(
        ids_df.select(bpe.decode("ids", tokenizer_json)), zip([*expected, "", "", "!"])
    )
    assert (
        spark.range(1)
        .select(bpe.decode(bpe.encode(F.lit("né"), tokenizer_json), tokenizer_json))
        .first()[0]
        == "né"
    )


@pytest.mark.parametrize(
    "change",
    [{"normalizer": {"type": "NFKC"}}, {"pre_tokenizer": {"type": "Whitespace"}}],
)
def test_rejects_unsupported_tokenizer_config(change):
    with pytest.raises(ValueError, match="Unsupported"):
        Vocabulary(json.dumps(json.loads(read_tokenizer(ENCODING_TOKENIZER)) | change))
