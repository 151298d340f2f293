from footfall.llm.__main__ import main
from footfall.llm.token_files import read_token_files
from tests.llm.corpora import make_documents_df, make_plain_documents
from tests.support import assert_tables_equal


def test_query_saves_result_and_keeps_token_files(spark, tmp_path):
    make_documents_df(spark, make_plain_documents(5)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        [
            "token_file_index",
            "--input",
            str(tmp_path),
            "--save",
            f"{tmp_path}/index",
            "--keep",
            f"{tmp_path}/tokens",
        ]
    )
    index_df = spark.read.parquet(f"{tmp_path}/index")
    assert index_df.count() == 5
    assert_tables_equal(
        index_df.drop("ids_crc32"),
        read_token_files(spark, f"{tmp_path}/tokens").drop("ids"),
    )
