"""Track which files of an input table a job has processed, for incremental loading."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame

from wattshed.sources.folders import Folder
from wattshed.sources.frames import create_local_df

OPENED_MARK = "_OPENED"
FINISHED_MARK = "_FINISHED"
LISTING_SCHEMA = "path string"


@dataclass(frozen=True)
class LoadBatch:
    """A batch of input files that are loaded together, with their data in ``rows``."""

    number: int
    rows: DataFrame
    listing: Folder

    def finish(self) -> None:
        self.listing.mark(FINISHED_MARK)


def get_pending_loads(ledger_dir: Folder, source_df: DataFrame) -> list[LoadBatch]:
    """Return unfinished batches, oldest first, then one batch of any new Parquet files in ``source_df``.

    Each batch's manifest is written to ``ledger_dir`` before it is returned, so a retry reads exactly the same rows.
    """
    spark = ledger_dir.spark

    def read_manifests(*manifest_dirs: Folder) -> set[str]:
        paths = [manifest_dir.path for manifest_dir in manifest_dirs]
        return (
            {
                path
                for (path,) in spark.read.schema(LISTING_SCHEMA)
                .parquet(*paths)
                .collect()
            }
            if paths
            else set()
        )

    def build_batch(batch_id: int, files: set[str]) -> LoadBatch:
        return LoadBatch(
            batch_id,
            spark.read.schema(source_df.schema).parquet(*sorted(files)),
            manifests[batch_id],
        )

    manifests = {
        int(folder.name.split("-")[0]): folder
        for folder in ledger_dir.children()
        if (folder / OPENED_MARK).exists()
    }
    pending_ids = [
        batch_id
        for batch_id in sorted(manifests)
        if not (manifests[batch_id] / FINISHED_MARK).exists()
    ]
    batches = [
        build_batch(batch_id, read_manifests(manifests[batch_id]))
        for batch_id in pending_ids
    ]
    if new_files := set(map(unquote, source_df.inputFiles())) - read_manifests(
        *manifests.values()
    ):
        batch_id = len(manifests)
        manifests[batch_id] = ledger_dir.new_scratch(str(batch_id))
        create_local_df(spark, zip(new_files), LISTING_SCHEMA).coalesce(
            1
        ).write.parquet(manifests[batch_id].path)
        manifests[batch_id].mark(OPENED_MARK)
        batches.append(build_batch(batch_id, new_files))
    return batches
