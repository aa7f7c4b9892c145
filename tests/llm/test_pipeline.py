"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(80, "passage")
ITEM = generate_text(25, "item")


def write_input_tables(
    spark, folder, texts: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]
    tables = {
        "documents": with_conflicting_columns(create_df(spark, rows, DOCUMENTS_DDL)),
        "labels": create_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_df(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(doc_id, generate_text(60, doc_id)) for doc_id in range(150)]
    toxic_rows = [
        (doc_id, f"{generate_text(40, doc_id)} grzwq") for doc_id in range(150, 190)
    ]
    overlapping_rows = [
        (200, f"{generate_text(60, 0)} more"),
        (201, f"{generate_text(90, 201)} {PASSAGE}"),
        (202, f"{PASSAGE} {generate_text(90, 202)}"),
        (203, PASSAGE),
        (204, f"{generate_text(90, 204)} {ITEM}"),
    ]
    texts = [*clean_rows, *toxic_rows, *overlapping_rows, *edge_case_rows()]
    labels = [(doc_id, int(doc_id >= 150)) for doc_id in range(180)]
    folder = write_input_tables(spark, tmp_path, texts, labels, [(1, ITEM)])

    docs, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{folder}/{name}")
        assert docs.dtypes == input_docs.dtypes
        dropped_ids.append(
            {r["doc_id"] for r in collect_dicts(input_docs)}
            - {r["doc_id"] for r in collect_dicts(docs)}
        )
    assert dropped_ids == [set(range(150, 190)), {200}, {203}, {204}]

    retained = {row["doc_id"]: row for row in collect_dicts(docs)}
    assert [
        doc_id for doc_id in retained if retained[doc_id]["text"] != dict(texts)[doc_id]
    ] == [202]
    assert (retained[202]["text"], retained[202]["n_chars"]) == (
        generate_text(90, 202),
        len(generate_text(90, 202)),
    )
    assert {
        row["doc_id"] for row in collect_dicts(pack_stage(spark, docs, folder))
    } == set(retained)


@pytest.mark.parametrize("texts", [[], [(1, None), (2, ITEM), (3, "a b"), (4, "A b")]])
def test_run_chains_the_stages(spark, tmp_path, texts):
    folder = write_input_tables(
        spark, tmp_path, texts, [], [(1, ITEM)] if texts else []
    )
    packed_df = corpus_pipeline.run(spark, folder).select(
        "doc_id", "length", "sequence_id", "offset"
    )
    assert sorted(packed_df.collect()) == (
        [(1, 1, 0, 3), (3, 3, 0, 0)] if texts else []
    )
