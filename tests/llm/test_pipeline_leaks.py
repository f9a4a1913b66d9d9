"""Test the pipeline's decontamination stage on many documents. All texts are synthetic."""

import corpus_pipeline
from foldgrade.llm.latent_index import LatentIndex
from foldgrade.session import create_small_df
from tests.llm.corpus import documents
from tests.support import assert_rows_equal


def test_decontaminate_fits_index_on_all_documents(spark, tmp_path, monkeypatch):
    leaked_text = " ".join(f"word{n}" for n in range(20))
    clean_rows = [(n, f"other{n}") for n in range(1_500)]
    benchmark_df = create_small_df(
        spark, [(0, leaked_text)], "item_id BIGINT, text STRING"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    row_counts, original_fit = [], LatentIndex.fit
    monkeypatch.setattr(
        LatentIndex,
        "fit",
        lambda *args: row_counts.append(args[1].count()) or original_fit(*args),
    )
    result_df = corpus_pipeline.decontaminate(
        spark, documents(spark, [*clean_rows, (-1, leaked_text)]), str(tmp_path)
    )
    assert_rows_equal(result_df, clean_rows)
    assert row_counts == [len(clean_rows) + 1]
