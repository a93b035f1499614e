"""End-to-end corpus pipeline tests, and tests of each operator on the sample tables."""

from __future__ import annotations

import html
import random
import re
from string import ascii_lowercase

import duckdb
import pytest

import corpus_pipeline
from tabletrace.llm import queries
from tabletrace.llm.__main__ import main
from tabletrace.llm.shard_layout import load_layout, read_shards
from tabletrace.llm.tables import load_corpus_table
from tabletrace.llm.token_ids import vocabulary_path
from tabletrace.llm.token_store import read_token_store
from tabletrace.plain_sql import load_duckdb_sql
from tests.llm.corpora import (
    apply_random_edits,
    generate_prose,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, tmp_path):
    languages = ["north", "south"]
    valid_rows = [
        (n, generate_prose(n, 200, languages[n % 2]), languages[n % 2])
        for n in range(20)
    ]
    valid_rows += [
        (20, generate_prose(20, 6000), None),
        (None, generate_prose(21, 200), "north"),
    ]
    dropped = {
        "language_id": [
            (30, None, "north"),
            (31, "", None),
            (32, "1 2 3 " * 40, "south"),
        ],
        "quality_rules": [
            (40, generate_prose(40, 12), "north"),
            (41, generate_prose(41, 20) * 30, "north"),
        ],
        "jaccard_join": [
            valid_rows[2],
            (50, valid_rows[0][1], None),
            (51, apply_random_edits(valid_rows[4][1], 0, 2), None),
        ],
    }
    rows = valid_rows + sum(dropped.values(), [])
    docs_df = add_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "score", "kept", "document", "ids"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        filtered_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert filtered_df.dtypes == docs_df.dtypes
        assert filtered_df.exceptAll(docs_df).isEmpty()
        assert (
            sorted(row[:3] for row in docs_df.exceptAll(filtered_df).collect())
            == dropped[name]
        )
        docs_df = filtered_df
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == {row[0] for row in valid_rows}
    assert (
        max(piece.offset + piece.length for piece in pieces) == queries.SEQUENCE_LENGTH
    )


@pytest.mark.parametrize("n_copies", [0, 3000])
def test_drops_gibberish_and_unknown_languages_but_keeps_bilingual_text(
    spark, tmp_path, n_copies
):
    # Synthetic test data: random letters, and reversed text as an unknown language.
    rng = random.Random(0)
    gibberish = [
        " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(n_words))
        for n_words in (60, 200, 5000)
    ]
    invalid_rows = [
        *zip(gibberish, (None, "north", None), strict=True),
        (generate_prose(1, 300)[::-1], None),
    ]
    valid_rows = [
        (generate_prose(seed, 200, lang), lang)
        for lang in ("north", "south")
        for seed in range(20)
    ]
    valid_rows += [
        (f"{generate_prose(50, 300)} {generate_prose(51, 300, 'south')}", None),
        (generate_prose(52, 5), None),
    ]
    valid_rows += [(generate_prose(53, 5000), None)] + [
        (generate_prose(54, 60), "north")
    ] * n_copies
    docs_df = table(
        spark,
        [(n, *row) for n, row in enumerate(valid_rows + invalid_rows)],
        DOCUMENT_SCHEMA,
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, str(tmp_path))
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(valid_rows))
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_keeps_texts_with_letters_when_corpus_is_unlabelled(spark, tmp_path):
    docs_df = table(
        spark, [(1, "é", None), (2, "12", None), (3, None, None)], DOCUMENT_SCHEMA
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, str(tmp_path))
    assert filtered_df.collect() == [(1, "é", None)]


def test_cli_commands_write_expected_outputs(spark, tmp_path):
    source = f"{tmp_path}/documents.parquet"
    table(spark, [(n, generate_prose(n, 60)) for n in range(6)]).write.parquet(source)
    tokenizer_args = ["--tokenizer", vocabulary_path(queries.WORD_VOCABULARY)]
    main(["report", "compression_quality", str(tmp_path), f"{tmp_path}/report"], spark)
    main(["pack", source, f"{tmp_path}/packed", *tokenizer_args], spark)
    main(["store", source, f"{tmp_path}/store", *tokenizer_args], spark)
    main(["reshard", source, f"{tmp_path}/two", "--shards", "2", "--plain"], spark)
    main(["reshard", f"{tmp_path}/two", f"{tmp_path}/three", "--shards", "3"], spark)

    assert spark.read.parquet(f"{tmp_path}/report").where("kept").count() == 6
    (sequence,) = spark.read.parquet(f"{tmp_path}/packed").collect()
    stored_ids = {
        row.doc_id: row.ids
        for row in read_token_store(spark, f"{tmp_path}/store").collect()
    }
    assert sequence.ids == b"".join(stored_ids[doc_id] for doc_id in sequence.doc_ids)
    shards_df = read_shards(spark, load_layout(spark, f"{tmp_path}/three"))
    assert sorted(row.shard for row in shards_df.collect()) == [0, 0, 1, 1, 2, 2]


def test_quality_rules_keep_high_quality_sample_documents(spark, data_dir):
    scored_df = queries.compression_quality(spark, data_dir).where("NOT base_failed")
    labelled_df = scored_df.join(load_corpus_table(spark, data_dir, "labels"), "doc_id")
    assert labelled_df.where("quality = 1 AND NOT kept").count() == 0
    assert labelled_df.where("quality = 0 AND NOT kept").count() > 0


def test_language_id_accuracy_on_held_out_sample_documents(spark, data_dir):
    held_out_df = queries.document_languages(spark, data_dir).where("held_out")
    labelled_df = held_out_df.join(
        load_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_sample_page_main_text_matches_article_element(spark, data_dir):
    pages_df = load_corpus_table(spark, data_dir, "pages")
    for row in (
        queries.page_main_text(spark, data_dir).join(pages_df, "page_id").collect()
    ):
        article = row.html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row.text == "\n".join(filter(None, blocks))


def test_sample_duplicate_groups_match_brute_force_shingle_join(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(load_duckdb_sql("similar_documents")).fetchall()
    assert_rows(queries.similar_documents(spark, data_dir), expected)


def test_sample_sequences_are_nearly_full_and_match_token_store(spark, data_dir):
    pieces_df = queries.packed_sequences(spark, data_dir)
    stored_df = queries.token_store_round_trip(spark, data_dir)
    n_tokens, n_sequences = pieces_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert stored_df.selectExpr("max(start + n_tokens)").first()[0] == n_tokens
    assert n_tokens > 0.995 * n_sequences * queries.SEQUENCE_LENGTH
    unsplit_df = stored_df.where(f"n_tokens <= {queries.SEQUENCE_LENGTH}")
    assert unsplit_df.join(pieces_df, ["doc_id", "ids_crc32"], "left_anti").isEmpty()


def test_sample_shard_sizes_differ_by_less_than_largest_document(spark, data_dir):
    shards_df = queries.balanced_shards(spark, data_dir)
    sizes = dict(shards_df.groupBy("shard").sum("size").collect())
    assert sorted(sizes) == list(range(queries.N_SHARDS))
    assert (
        max(sizes.values()) - min(sizes.values())
        < shards_df.selectExpr("max(size)").first()[0]
    )


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.embedding_duplicates, "embeddings"),
        (queries.byte_bpe_round_trip, "documents"),
        (queries.url_verdicts, "pages"),
    ],
)
def test_every_sample_row_has_one_result(spark, data_dir, query, name):
    input_df = load_corpus_table(spark, data_dir, name)
    key = input_df.columns[0]
    assert sorted(query(spark, data_dir).select(key).collect()) == sorted(
        input_df.select(key).collect()
    )
