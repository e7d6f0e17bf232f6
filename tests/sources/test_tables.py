from tests.support.rows import collect_sorted_tuples, write_parquet
from tidemark.sources.tables import Table

NUMBERS_TABLE = Table("numbers", "n int")


def test_read_excludes_partition_columns(spark, tmp_path):
    for day in (1, 2):
        write_parquet(
            tmp_path / f"day={day}" / "rows.parquet", NUMBERS_TABLE.schema, [(7,)]
        )
    assert collect_sorted_tuples(
        NUMBERS_TABLE.read(spark, str(tmp_path)).distinct()
    ) == [(7,)]


def test_single_file_stream_ignores_sibling_files(spark, tmp_path):
    write_parquet(tmp_path / "a.parquet", NUMBERS_TABLE.schema, [(1,)])
    path = write_parquet(tmp_path / "[a], b.parquet", NUMBERS_TABLE.schema, [(2,)])
    streamed_rows = []
    writer = NUMBERS_TABLE.read_stream(spark, path).writeStream.trigger(
        availableNow=True
    )
    writer = writer.option("checkpointLocation", str(tmp_path / "_progress"))
    writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(collect_sorted_tuples(batch_df))
    ).start().awaitTermination()
    assert streamed_rows == [(2,)]
