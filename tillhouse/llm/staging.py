"""Stage intermediate tables in shared storage so they survive executor loss."""

from pyspark.sql import DataFrame

from tillhouse.session import create_scratch_folder


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table that lasts for the lifetime of the application.

    Unlike a checkpoint, the table is compressed, supports column pruning and has a known size. Spark therefore
    broadcasts it only if it is small, and can otherwise apply skew join optimization to hot keys.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_and_release(df: DataFrame) -> DataFrame:
    """Materialize the result of large shuffles with ``store``, then free their disk space for the next step.

    Spark deletes shuffle files when their plan is garbage collected, and by default forces a GC only every
    30 minutes.
    """
    stored_df = store(df)
    df.sparkSession._jvm.System.gc()
    return stored_df
