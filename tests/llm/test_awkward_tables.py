"""Test all operators on empty tables, null ids, duplicate rows and column name collisions."""

import re

import pytest
from pyspark.sql.functions import lit

from shelfrank.llm.byte_bpe import ByteVocabulary, encode_and_decode
from shelfrank.llm.inputs import RANKS_FILE, TOKENIZER_FILE, get_tokenizer_path
from shelfrank.llm.language_model import LanguageModel
from shelfrank.llm.licence_scan import scan_licences
from shelfrank.llm.line_quality import assess_quality
from shelfrank.llm.packing import pack_documents
from shelfrank.llm.secret_scan import find_secrets
from shelfrank.llm.sharding import assign_shards
from shelfrank.llm.simhash import near_duplicate_groups
from shelfrank.llm.spot_signatures import fingerprint_documents
from shelfrank.llm.toxicity import ToxicityClassifier
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, corpus, prose
from tests.support import assert_tables_equal, get_physical_plan, table

OPERATORS = {
    "licences": scan_licences,
    "simhash": near_duplicate_groups,
    "byte_bpe": lambda docs: encode_and_decode(
        docs, ByteVocabulary.read(get_tokenizer_path(RANKS_FILE))
    ),
    "packing": lambda docs: pack_documents(docs, get_tokenizer_path(TOKENIZER_FILE)),
    "language_model": lambda docs: LanguageModel.fit(docs).score(docs),
    "secrets": find_secrets,
    "toxicity": lambda docs: ToxicityClassifier.train(
        docs, docs.select("doc_id", lit(0).alias("toxic"))
    ).score(docs),
    "spot_signatures": fingerprint_documents,
    "sharding": lambda docs: assign_shards(docs, 4),
    "quality": assess_quality,
}

INTERNAL_COLUMN_NAMES = [
    "range_id",
    "place",
    "lane",
    "bin",
    "label",
    "count",
    "token",
    "first",
    "root",
    "odd.name",
    "document",
]


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_tables_preserve_schema_and_results(spark, monkeypatch, name):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(0, 20_000)]),
        (None, prose(1)),
        (None, None),
        (50, prose(2)),
        (50, prose(2)),
    ]
    # The last text is deliberately invalid UTF-8.
    docs = table(spark, DOCUMENTS_SCHEMA, rows).union(
        spark.sql("SELECT 51, CAST(X'61FF62' AS STRING)")
    )
    result = OPERATORS[name](docs)
    expected = result.drop("text").toArrow()
    assert set(expected["doc_id"].to_pylist()) == {51, *(doc_id for doc_id, _ in rows)}

    colliding_columns = [
        column.upper() for column in result.columns if column not in docs.columns
    ] + INTERNAL_COLUMN_NAMES
    docs_with_collisions = docs.withColumns(
        dict.fromkeys(colliding_columns, lit(None).cast("date"))
    )
    # Also split each batch into many blocks, as happens with production data volumes.
    monkeypatch.setattr("shelfrank.llm.blocks.BLOCK_BYTES", 100)
    assert_tables_equal(
        OPERATORS[name](docs_with_collisions).select(expected.column_names), expected
    )

    empty_result = OPERATORS[name](corpus(spark, []))
    assert (empty_result.dtypes, empty_result.collect()) == (result.dtypes, [])


@pytest.mark.parametrize("name", ["licences", "spot_signatures", "quality"])
def test_expression_operators_avoid_python_udfs_and_shuffles(spark, small_dir, name):
    plan = get_physical_plan(
        OPERATORS[name](spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
