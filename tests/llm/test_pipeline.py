import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from hustings.llm.queries import read_corpus_table
from hustings.sources.scratch import materialize
from tests.comparison import tuples
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, read_sample_rows
from tests.llm.test_jaccard import reference_jaccard_groups


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    results = [read_corpus_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == results[0].dtypes
        results.append(materialize(stage(spark, results[-1], sample_dir)))
    raw, filtered, exact_deduped, fuzzy_deduped, mixed = map(tuples, results[:-1])

    retained_ids = {row[0] for row in filtered}
    label_matches = [
        (doc_id in retained_ids) == label
        for doc_id, label in read_sample_rows(sample_dir, "labels", "doc_id", "quality")
    ]
    assert set(filtered) < set(raw) and sum(label_matches) > 0.97 * len(label_matches)
    assert exact_deduped == sorted({row[1]: row for row in filtered}.values())
    representative_ids = {
        doc_id
        for doc_id, _, component_id, _ in reference_jaccard_groups(exact_deduped)
        if doc_id == component_id
    }
    assert (
        fuzzy_deduped
        == [row for row in exact_deduped if row[0] in representative_ids]
        != exact_deduped
    )
    assert set(mixed) <= set(fuzzy_deduped) and set(Counter(mixed).values()) == {1, 2}
    digests = [(row[0], hashlib.sha256(row[1].encode()).hexdigest()) for row in mixed]
    assert tuples(results[-1], "doc_id", "decoded_sha256") == sort_rows(digests)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.sql(
        "SELECT * FROM VALUES (4L, 1), (NULL, 0), (9L, NULL) t(doc_id, quality)"
    ).write.parquet(str(tmp_path / "labels.parquet"))
    output_counts = Counter(
        tuples(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "decoded_sha256")
    )
    assert output_counts.keys() <= {
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text, _ in rows
    }
    assert len({digest for _, digest in output_counts}) == len(output_counts) and bool(
        output_counts
    ) == bool(rows)
    assert set(output_counts.values()) <= {1, 2}
