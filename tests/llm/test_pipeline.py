"""End-to-end pipeline tests on documents with injected test cases. Insults and addresses are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.texts import documents, with_conflicting_columns, words
from tradegrain import scratch
from tradegrain.sources.literals import literal_table

VOCABULARY = words("vocabulary", 500)
TOXIC_DOC_IDS = set(range(0, 150, 5))


def make_text(seed, length=120):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=length))


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the pipeline and return the input and each stage's output, with rows in file order."""
    data_dir = tmp_path_factory.mktemp("pipeline")
    rows = [
        (
            n,
            make_text(n) + " zorgax vexwyz" * 2 * (n in TOXIC_DOC_IDS),
            "en",
            "abc"[n % 3],
        )
        for n in range(150)
    ]
    rows += [
        (150, make_text(1), None, "a"),
        (151, f"{make_text(2)} more", "en", "b"),
        rows[3],
        (152, None, None, None),
    ]
    rows += [
        (153, "", "en", "a"),
        (154, "mail ann@example.org", "en", None),
        (None, "no id", "en", "a"),
    ]
    rows += [(155, make_text("long", 40_000), "en", "a")]
    docs = documents(spark, rows, "lang string, source string").withColumn(
        "n_chars", lit(None).cast("long")
    )
    with_conflicting_columns(docs).write.parquet(str(data_dir / "documents"))
    labels = [(n, int(n in TOXIC_DOC_IDS) if n != 7 else None) for n in range(100)]
    literal_table(spark, labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    names = ["documents"]
    for name, stage in corpus_pipeline.STAGES:
        stage(
            spark, spark.read.parquet(str(data_dir / names[-1])), str(data_dir)
        ).write.parquet(str(data_dir / name))
        names.append(name)
    return {
        name: pd.read_parquet(data_dir / name).fillna({"doc_id": -1}) for name in names
    }


def get_removed_ids(results, before, after):
    return Counter(results[before]["doc_id"]) - Counter(results[after]["doc_id"])


def test_all_stages_except_last_preserve_columns(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(results[name]) == list(results["documents"]) and set(
            results[name]["score"]
        ) == {"my score"}


def test_toxicity_stage_removes_exactly_the_toxic_documents(results):
    assert get_removed_ids(results, "documents", "toxicity") == Counter(TOXIC_DOC_IDS)


def test_deduplication_keeps_one_document_per_class(results):
    assert get_removed_ids(results, "toxicity", "near_duplicates") == Counter(
        [3, 150, 151, 153]
    )


def test_masking_changes_only_pii(results):
    before, after = (
        results[name].set_index("doc_id").sort_index()
        for name in ("near_duplicates", "personal_data")
    )
    assert after["text"].drop(154).equals(before["text"].drop(154))
    assert tuple(after.loc[154, ["text", "n_chars"]]) == ("mail [EMAIL]", 12)


def test_packing_preserves_mixture_order_and_upsampled_rows(results):
    mixed = results["mixing"]
    pieces = results["packing"].sort_values(["sequence_id", "offset"])
    assert (
        mixed["doc_id"].value_counts().max() == 3
        and not mixed["doc_id"].is_monotonic_increasing
    )
    assert list(pieces[pieces["start"] == 0]["doc_id"]) == list(mixed["doc_id"])


def get_packing_order(spark, docs):
    pieces = (
        corpus_pipeline.pack_sequences(spark, docs, "")
        .where("start = 0")
        .orderBy("sequence_id", "offset")
    )
    return [piece.doc_id for piece in pieces.collect()]


def test_packing_preserves_mixture_order_without_intermediate_files(spark):
    docs = documents(
        spark, [(n, make_text(n), "abc"[n % 3]) for n in range(90)], "source string"
    )
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert get_packing_order(spark, mixed) == [row.doc_id for row in mixed.collect()]


def test_part_files_are_packed_in_numeric_order(spark, tmp_path):
    names = {7: "20000-x-c999", 5: "20000-x-c1000", 3: "100000-x-c000"}
    for doc_id, name in names.items():
        pd.DataFrame({"doc_id": [doc_id, doc_id - 1], "text": "x"}).to_parquet(
            tmp_path / f"part-{name}.parquet"
        )
    assert get_packing_order(
        spark, spark.read.parquet(str(tmp_path)).where("doc_id > 2")
    ) == [7, 6, 5, 4, 3]


def test_empty_corpus_returns_no_rows_and_cleans_up_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        scratch, "shared_folder", lambda session: str(tmp_path / "scratch")
    )
    documents(spark, [], "lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    literal_table(spark, [], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(list(tmp_path.glob("scratch/*/table-*"))) == 1
