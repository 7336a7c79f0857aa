"""Round-by-round execution of iterative DataFrame algorithms.

An iterative operator (components, PageRank, shortest paths, graph
simulation) computes round ``k + 1`` from the state of round ``k``.  This
helper owns that state:

* every round's state is materialised by exactly one action, a Parquet
  write to ``<state_dir>/round-<k>``, during which convergence figures are
  gathered with :class:`pyspark.sql.Observation` instead of a second job;
* reading the state back cuts the lineage, so plans stay the size of one
  round (a state that joins to itself would otherwise nest its whole history
  into every plan), size estimates are reset, and a lost executor only
  recomputes the current round;
* with a ``key``, rounds are saved in buckets by its hash, one for each shuffle partition, so
  joins and aggregates on it read the state where it lies instead of shuffling it;
* a new run pointed at the same ``state_dir`` resumes from the latest
  complete saved round instead of starting over, but only with the tables and
  parameters that the folder was first used with.

Only round folders written by this run are removed, and never the latest.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from graphloom import workspace

_ROUND_DIR = re.compile(r"^round-(\d{6})$")


class RoundLimitReached(RuntimeError):
    """Raised when an iterative operator hits ``max_rounds`` unconverged."""


def _fingerprint(rows: DataFrame) -> str:
    """Number and hash sum of the rows, whatever their order."""
    found = rows.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("hash")).first()
    return f"{found['n']} {found['hash']}"


def claim_folder(spark: SparkSession, folder: str | None, *tables: DataFrame, **parameters) -> None:
    """Tie a folder to the tables and parameters of the run that first uses it.

    Later runs in the folder go on from what it holds, so one with other input is refused.
    To be called before anything in the folder is overwritten.  Without a folder there is
    nothing to go on from.
    """
    if folder is None:
        return
    now = "\n".join([*map(_fingerprint, tables), *(f"{k}={v!r}" for k, v in sorted(parameters.items()))])
    marker = f"{folder.rstrip('/')}/input"
    before = workspace.read_marker(spark, marker)
    if before is None:
        workspace.write_marker(spark, marker, now)
    elif before != now:
        raise ValueError(f"{folder} holds results of other input or parameters; use a new folder")


@dataclass
class RoundState:
    """Durable, resumable state of one iterative computation.

    ``key`` names the column or columns that rounds are bucketed by.
    """

    spark: SparkSession
    name: str
    state_dir: str | None = None
    key: str | list[str] | None = None
    _written: list[str] = field(default_factory=list)

    def __post_init__(self) -> None:
        self._may_resume = self.state_dir is not None
        if self.state_dir is None:
            self.state_dir = workspace.new_run_dir(self.spark, self.name)
        self.state_dir = self.state_dir.rstrip("/")

    # -- resume -----------------------------------------------------------
    def check_input(self, *tables: DataFrame, **parameters) -> None:
        """Refuse to go on from rounds that were computed from other input."""
        if self._may_resume:
            claim_folder(self.spark, self.state_dir, *tables, **parameters)

    def saved_rounds(self) -> list[int]:
        """The completely saved rounds, in order."""
        found = [int(m[1]) for n in workspace.list_dirs(self.spark, self.state_dir) if (m := _ROUND_DIR.match(n))]
        return sorted(k for k in found if workspace.path_exists(self.spark, f"{self._path(k)}/_SUCCESS"))

    def latest(self) -> tuple[int, DataFrame] | None:
        """The latest completely saved round, if any: ``(round, state)``."""
        rounds = self.saved_rounds()
        return (rounds[-1], self.spark.read.parquet(self._path(rounds[-1]))) if rounds else None

    def _path(self, k: int) -> str:
        return f"{self.state_dir}/round-{k:06d}"

    # -- one round ----------------------------------------------------------
    def commit(self, k: int, state: DataFrame, metrics: dict[str, Column] | None = None) -> tuple[DataFrame, dict]:
        """Materialise round ``k``'s state with one action.

        Returns the state to use for the next round and the observed
        metrics (``metrics`` maps a name to an aggregate Column evaluated
        over ``state`` while it is being materialised).
        """
        seen, n_buckets = None, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        keys = [self.key] if isinstance(self.key, str) else self.key
        if keys:
            state = state.repartition(n_buckets, *keys)
        if metrics:
            seen = Observation(f"{self.name}-round-{k}")
            state = state.observe(seen, *[c.alias(n) for n, c in metrics.items()])
        path = self._path(k)
        if not keys:
            state.write.mode("overwrite").parquet(path)
            saved = self.spark.read.parquet(path)
        else:
            saved = workspace.bucketed(state, path, n_buckets, keys)
        self._written.append(path)
        while len(self._written) > 2:  # older rounds are spent
            workspace.remove_dir(self.spark, self._written.pop(0))
        return saved, (dict(seen.get) if seen is not None else {})

    def save(self, k: int, state: DataFrame) -> DataFrame:
        """Write round ``k`` durably (no-op if it is already complete, as when
        this run wrote it or a resumed run read it)."""
        path = self._path(k)
        if path in self._written or workspace.path_exists(self.spark, f"{path}/_SUCCESS"):
            return self.spark.read.parquet(path)
        return self.commit(k, state)[0]


def check_limit(k: int, max_rounds: int | None, name: str) -> None:
    if max_rounds is not None and k >= max_rounds:
        raise RoundLimitReached(
            f"{name} did not converge within {max_rounds} rounds; "
            "its partial state is not a result"
        )
