import os

from tessera.session import new_folder, read_table, shared_root, unique_name


def test_shared_root_is_the_configured_checkpoint_folder(spark):
    # A folder given without a scheme comes back with the one that the workers resolve it to.
    assert shared_root(spark) == "file:" + spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert spark.sparkContext.getCheckpointDir()


def test_new_folders_and_names_are_unique_and_not_created(spark):
    folders = {new_folder(spark, "x") for _ in range(20)}
    assert len(folders) == 20 and not any(os.path.exists(f) for f in folders)
    assert len({unique_name("t") for _ in range(20)}) == 20


def test_read_table_joins_the_folder_and_name(spark, tables):
    assert read_table(spark, tables + "/", "ad_catalog").count() == read_table(spark, tables, "ad_catalog").count()
