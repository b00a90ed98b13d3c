import zlib
from collections import Counter

import pytest
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    row_multiset,
    create_documents_df,
    generate_text,
    write_tables,
)
from tests.llm.test_packing import reference_chunks, validated_sequence_lengths
from tillroll.llm import packing, queries
from tillroll.llm.steps import stored


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = "Thank you for reading page 1."
    article = generate_text(100, 3000)
    texts = [
        f"{generate_text(0, 60)}\n{footer}",
        f"{generate_text(1, 60)}\n{footer.replace('1', '22')}",
        generate_text(0, 60),
        "Too short.",
        " | ".join(generate_text(4, 60).split()),
        article,
        article.replace(".", "; indeed.", 1),
        *(generate_text(seed, 60) for seed in range(7, 80)),
        f"{article} {'indeed' * 8}.",
    ]
    rows = [
        (doc_id, text, "en", "web" if doc_id % 4 else "books")
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, rows, [])
    stage_outputs = []
    docs = input_df = queries.read(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        stage_outputs.append({row.doc_id: row.text for row in docs.collect()})
    assert [set(range(81)) - set(output) for output in stage_outputs[:3]] == [
        {3, 4},
        {2, 3, 4, 6},
        {2, 3, 4, 6, 80},
    ]
    assert (stage_outputs[2][0], stage_outputs[2][1]) == (
        texts[0],
        generate_text(1, 60),
    )
    assert stage_outputs[3] and stage_outputs[3].items() < stage_outputs[2].items()

    packed_df = corpus_pipeline.run(spark, data_dir)
    assert row_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == reference_chunks(stage_outputs[3].items())
    assert validated_sequence_lengths(packed_df, 2048)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stages_handle_edge_case_rows(spark, odd_dir, odd_docs, name, stage):
    result_df = stored(stage(spark, odd_docs, odd_dir))
    assert Counter() < row_multiset(result_df) <= row_multiset(odd_docs)
    assert_extra_columns_preserved(result_df)


def test_sequences_can_be_assembled_from_final_stage_output(spark, vacant_dir):
    texts = [generate_text(0, 1500), generate_text(1, 60), generate_text(2, 5)]
    packed_df = stored(
        corpus_pipeline.pack_sequences(
            spark, create_documents_df(spark, texts), vacant_dir
        )
    )
    ids_by_sequence = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = Counter()
    for row in packed_df.collect():
        chunk_bytes = ids_by_sequence[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
        actual[
            row.doc_id, row.piece, row.start, row.length, zlib.crc32(chunk_bytes)
        ] += 1
    assert actual == reference_chunks(list(enumerate(texts)))


def test_empty_corpus_produces_no_chunks(spark, vacant_dir):
    assert corpus_pipeline.run(spark, vacant_dir).count() == 0


@pytest.mark.parametrize(
    "query",
    [queries.deduplicated_lines, queries.personal_data_spans, queries.shard_assignment],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, tiny_dir, monkeypatch, capsys, query
):
    def with_explain(action):
        return lambda df: (df.explain(), action(df))[1]

    monkeypatch.setattr(
        DataFrame, "write", property(with_explain(DataFrame.write.fget))
    )
    monkeypatch.setattr(DataFrame, "checkpoint", with_explain(DataFrame.checkpoint))
    query(spark, tiny_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if node in plans
    ]
