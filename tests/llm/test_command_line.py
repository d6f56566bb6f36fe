import pytest

from tallyfold.llm.__main__ import main
from tallyfold.llm.corpus import DOCUMENTS
from tests.support import to_multiset, write_tables


def test_writes_query_result_and_fails_if_output_exists(spark, tmp_path):
    rows = [(1, "Same", None, None, 4), (2, "same", None, None, 4)]
    data_dir = write_tables(tmp_path / "data", {DOCUMENTS: rows})
    argv = ["exact_duplicate_groups", "--data", data_dir, "--output", f"{tmp_path}/out"]
    main(argv)
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert to_multiset(output_df.select("doc_id", "keep_id")) == to_multiset(
        [(1, 2), (2, 2)]
    )
    with pytest.raises(FileExistsError):
        main(argv)
