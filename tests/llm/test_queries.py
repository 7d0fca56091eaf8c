"""Tests for the corpus queries on the sample tables, and for the corpus pipeline."""

import hashlib
import html
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    replace_words,
    words_of,
)
from tests.llm.test_tokenizers import reference_token_ids
from tillhouse.llm import __main__ as command_line
from tillhouse.llm import queries
from tillhouse.llm.staging import store


@pytest.fixture(scope="module")
def table(sample_dir):
    def read_rows(table_name, *columns):
        return list(
            zip(
                *pq.read_table(f"{sample_dir}/{table_name}.parquet")
                .select(columns)
                .to_pydict()
                .values()
            )
        )

    return read_rows


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_predicts_toxicity_of_held_out_documents(spark, sample_dir, table):
    predictions = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    assert all(
        row[1:] == (assign_fold(row.doc_id, 4) == 2, row.score, int(row.score >= 0.3))
        for row in predictions.values()
    )
    labels = table("labels", "doc_id", "toxic")
    confusion_matrix = Counter(
        (toxic, predictions[doc_id].predicted)
        for doc_id, toxic in labels
        if predictions[doc_id].held_out
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        >= 0.85
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir, table):
    predictions = queries.language_predictions(spark, sample_dir).collect()
    lang_by_id = dict(table("documents", "doc_id", "lang"))
    assert len(predictions) == len(lang_by_id) and all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in predictions
    )
    is_correct = [
        row.lang_pred == lang_by_id[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_token_counts_and_digests_match_reference_tokenizer(spark, sample_dir, table):
    expected_counts, expected_digests = [], []
    for doc_id, text in table("documents", "doc_id", "text"):
        num_tokens = len(reference_token_ids(queries.COUNTING_TOKENIZER, text))
        token_ids = reference_token_ids(queries.ENCODING_TOKENIZER, text)
        expected_counts.append(
            (doc_id, len(text.encode()), num_tokens, num_tokens > 2_048)
        )
        expected_digests.append(
            (
                doc_id,
                len(token_ids),
                sha256_hex(",".join(map(str, token_ids))),
                sha256_hex(text),
            )
        )
    assert_rows_equal(queries.document_token_counts(spark, sample_dir), expected_counts)
    assert_rows_equal(queries.encoding_digests(spark, sample_dir), expected_digests)


def test_page_texts_match_article_content(spark, sample_dir, table):
    expected = []
    for page_id, url, page_html in table("pages", "page_id", "url", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, sample_dir), expected)


def test_cli_writes_job_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    documents(spark, [(1, "two words"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    command_line.main(["document-fingerprints", str(tmp_path), f"{tmp_path}/result"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result").select("doc_id", "marks.position"),
        [(1, [0]), (2, [])],
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    passage = random_text(900, 60)
    long_text = random_text(901, 3_000)
    texts = [
        f"{random_text(doc_id, 40)} {'snorkwit ba grumpch' * (doc_id % 5 == 0)}"
        for doc_id in range(100)
    ]
    texts += [
        long_text,
        replace_words(long_text, 7),
        f"first\n{passage} {random_text(902, 3)}",
    ]
    texts += [f"{random_text(903, 50)}\n{passage}", *EDGE_CASE_TEXTS]
    rows = [
        (doc_id, text, None, [None, "a", "b"][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(80)]
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = documents(spark, [*rows, rows[1]]).withColumns(
        {"n_chars": F.length("text").cast("long")}
    )
    docs = docs.withColumns(
        dict.fromkeys(("removed", "shard", "original"), F.lit("mine"))
    )

    stage_outputs, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(docs.collect())
    non_toxic, deduped, passage_deduped, mixed, encoded = stage_outputs

    assert {row.doc_id for row in non_toxic} == set(range(len(texts))) - set(
        range(0, 100, 5)
    )
    assert sorted(row.doc_id for row in deduped) == sorted(
        {row.doc_id for row in non_toxic} - {101, 105, 106}
    )
    assert {row.doc_id: row.text for row in passage_deduped} == {
        row.doc_id: row.text for row in deduped
    } | {103: random_text(903, 50)}
    source_word_counts = [
        sum(len(words_of(row.text)) for row in mixed if row.source == source)
        for source in ("a", "b", None)
    ]
    total_words = sum(len(words_of(row.text)) for row in passage_deduped)
    assert source_word_counts == pytest.approx(
        [total_words / 6, total_words / 3, total_words / 2], abs=1
    )
    assert all(row.n_chars == len(row.text) and row.shard == "mine" for row in mixed)
    expected = [
        (row.doc_id, reference_token_ids(queries.ENCODING_TOKENIZER, row.text), True)
        for row in mixed
    ]
    assert_rows_equal(
        [(row.doc_id, row.ids, row.round_trips) for row in encoded], expected
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
