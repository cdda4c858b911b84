import random
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from gaugeflow.llm.decontamination import decontaminate
from gaugeflow.llm.queries import read_input
from gaugeflow.llm.steps import store
from gaugeflow.schemas import INT, LONG, TEXT, record
from tests.llm.corpus import words


def good(seed: object, n_words: int = 120) -> str:
    return " ".join(random.Random(repr(seed)).choices(words("good", 400), k=n_words))


def write_inputs(
    data_dir: Path,
    texts: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    def write_parquet(name: str, rows: list[tuple], schema: StructType) -> None:
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )

    rows = [
        (doc_id, text, None, len(text or ""), "own", "own", "own")
        for doc_id, text in texts
    ]
    write_parquet(
        "documents",
        rows,
        record(
            doc_id=LONG,
            text=TEXT,
            lang=TEXT,
            n_chars=LONG,
            score=TEXT,
            row=TEXT,
            n_hit=TEXT,
        ),
    )
    write_parquet("labels", labels, record(doc_id=LONG, quality=INT))
    write_parquet("benchmark", benchmark_items, record(item_id=LONG, text=TEXT))
    return str(data_dir)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    clean_docs = [(i, good(i)) for i in range(40)]
    low_quality_docs = [(40 + i, "$$$ ".join(words(i, 80)).upper()) for i in range(20)]
    benchmark_text = good("item", 14)
    injected_docs = [
        (100, good(0)),
        (101, f"{good(101)}\n{good(1)}"),
        (102, good(2).replace(" ", "\n", 60)),
        (103, f"{good(103)} {benchmark_text}"),
        (104, f"{good(104, 30_000)} {benchmark_text}"),
    ]
    edge_case_docs = [
        (None, good("no id")),
        (105, None),
        (106, ""),
        (107, good(107)),
        (107, good(107)),
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id, _ in clean_docs + low_quality_docs]
    data_dir = write_inputs(
        tmp_path,
        clean_docs + low_quality_docs + injected_docs + edge_case_docs,
        labels,
        [(1, benchmark_text)],
    )

    docs = read_input(spark, data_dir, "documents")
    input_dtypes = docs.dtypes
    remaining_ids = {row.doc_id for row in docs.collect()}
    dropped_by_stage = {}
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = store(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        dropped_by_stage[name], remaining_ids = remaining_ids - set(rows_by_id), set(
            rows_by_id
        )
    assert list(dropped_by_stage.values()) == [set(range(40, 60)), {100}, {102}, {103}]

    expected = dict(clean_docs + edge_case_docs) | {
        101: good(101),
        104: f"{good(104, 30_000)} ",
    }
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == expected
    assert all(
        row[3:] == (len(row.text or ""), "own", "own", "own")
        for row in rows_by_id.values()
    )
    assert pack_stage(spark, docs, data_dir).where("start = 0").count() == len(expected)


def test_empty_inputs_produce_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(tmp_path, [], [], [])).isEmpty()


def test_removes_benchmark_ngrams_formed_by_earlier_removals(spark, tmp_path):
    outer_words = words("outer", 13)
    inner_text = good("inner", 13)
    clean_text = good(1, 1000)
    nested_text = " ".join([*outer_words[:6], inner_text, *outer_words[6:]])
    texts = [(1, f"{clean_text} {nested_text}"), (2, f"{good(2, 300)} {nested_text}")]
    data_dir = write_inputs(
        tmp_path, texts, [], [(1, " ".join(outer_words)), (2, inner_text)]
    )
    decontaminated_df = corpus_pipeline.drop_benchmark_text(
        spark, read_input(spark, data_dir, "documents"), data_dir
    )
    assert [(row.doc_id, row.text) for row in decontaminated_df.collect()] == [
        (1, f"{clean_text} ")
    ]


def drop_contaminated(spark, docs, data_dir):
    return decontaminate(docs, read_input(spark, data_dir, "benchmark")).where(
        "NOT contaminated"
    )


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_low_quality, drop_contaminated])
def test_filtering_on_udf_result_evaluates_udf_once(spark, tmp_path, stage):
    data_dir = write_inputs(
        tmp_path, [(1, good(1)), (2, "$$$")], [(1, 1), (2, 0)], [(1, good("item", 14))]
    )
    filtered_df = stage(spark, read_input(spark, data_dir, "documents"), data_dir)
    with redirect_stdout(StringIO()) as plan:
        filtered_df.explain()
    assert plan.getvalue().count("ArrowEvalPython") == 1
