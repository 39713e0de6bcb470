"""One analysis over one data folder: the tables it writes and reuses.

A workspace writes the rating facts, splits, tuning curves and models once, as
they are asked for, and hands later jobs the written tables. Jobs that pass over
the facts once read the input tables instead. Jobs
run in the same session over the same unchanged inputs share a workspace, so
the facts and splits are built once, as a data team would schedule them.
"""

from __future__ import annotations

import threading

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from ratecraft.operators.facts import FACT_COLUMNS, enrich, with_time_keys
from ratecraft.operators.splits import COPY_COLUMN
from ratecraft.plans.store import TableStore
from ratecraft.sources.tables import SCHEMAS, read_table, table_path

_LOCK = threading.Lock()
_WORKSPACES: dict[tuple, "Workspace"] = {}


def _signature(spark: SparkSession, data_dir: str) -> tuple | None:
    """Paths, sizes and times of all input files, from Spark's own file system; null if they can't be listed."""
    jvm, conf, files = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf(), []
    try:
        for name in SCHEMAS:
            path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
            system = path.getFileSystem(conf)
            if system.exists(path):
                found = system.listFiles(path, True)
                while found.hasNext():
                    status = found.next()
                    files.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    except Py4JJavaError:
        return None
    return tuple(sorted(files))


class Workspace:
    """Tables of one analysis run over the rating tables in ``data_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store: TableStore | None = None,
        tables: dict[str, DataFrame] | None = None,
    ):
        """``tables`` take the place of the data folder's tables of the same names."""
        self.spark = spark
        self.tables = tables or {}
        self.data_dir = data_dir
        self.store = store or TableStore(spark, label="analysis")
        self._facts: DataFrame | None = None
        self.cache: dict[tuple, object] = {}
        self.lock = threading.RLock()

    def table(self, name: str) -> DataFrame:
        """An input table of the data folder."""
        if name in self.tables:
            return self.tables[name].select(*SCHEMAS[name].names)
        return read_table(self.spark, self.data_dir, name)

    def numbered_facts(self) -> DataFrame:
        """The rating facts with each row's copy number, written once as a table.

        The time keys follow from ``ts``, so they are computed on reading.
        """
        with self.lock:
            if self._facts is None:
                built = enrich(self.table("ratings"), self.table("movies"), number_copies=True)
                written = self.store.write(built.drop("rated_at", "week"), "facts")
                self._facts = with_time_keys(written).select(*FACT_COLUMNS, COPY_COLUMN)
            return self._facts

    def stored_facts(self) -> DataFrame:
        """The nine fact columns from the written table, for jobs that pass over them several times."""
        return self.numbered_facts().select(*FACT_COLUMNS)

    def facts(self) -> DataFrame:
        """The nine fact columns for a single pass: from the written table if there is one, else joined on the fly."""
        if self._facts is not None:
            return self.stored_facts()
        return enrich(self.table("ratings"), self.table("movies"))

    def rated(self) -> DataFrame:
        """The facts without their catalogue columns, straight from the ratings."""
        return with_time_keys(self.table("ratings").where("rating is not null"))

    def memo(self, key: tuple, build):
        """Builds a value once per workspace (tables written, scalars collected)."""
        with self.lock:
            if key not in self.cache:
                self.cache[key] = build()
            return self.cache[key]


def workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """The shared workspace for ``data_dir`` in this session; a new one if its files changed or can't be listed."""
    signature = _signature(spark, data_dir)
    if signature is None:
        return Workspace(spark, data_dir)
    key = (spark.sparkContext.applicationId, data_dir, signature)
    with _LOCK:
        ws = _WORKSPACES.get(key)
        if ws is None:
            ws = Workspace(spark, data_dir)
            _WORKSPACES[key] = ws
        return ws


def forget_workspaces() -> None:
    """Drops the in-process record of workspaces, so the next job builds afresh.

    Written tables stay on disk; only the reuse within this process ends.
    """
    with _LOCK:
        _WORKSPACES.clear()
