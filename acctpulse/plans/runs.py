"""End-to-end runs: loading sources, the data-quality run and the monthly scoring run.

Published tables are Parquet folders under a publish root, and can be read by name once a
run has written them all. Give each run a new root, so that earlier results stay readable. The score outputs are partitioned by month so that the
reports read a single partition.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, HealthConfig
from ..operators import quality, reports, scoring
from ..operators.scoring import AHM_COLUMNS, REP_COLUMNS
from ..session import checkpoint_root
from ..sources import SOURCE_NAMES, Sources, export_csv, export_json, name_table, publish_table, source_row_counts
from .chain import ScoreChain

log = logging.getLogger(__name__)


class DataQualityError(RuntimeError):
    """Raised when the quality gate is not safe and the run was not overridden."""


def load_sources(spark: SparkSession, root: str, publish_root: str, fmt: str = "parquet") -> DataFrame:
    """Read the ten sources with declared schemas, keep every row, publish each as
    ``publish_root/<name>`` and as table ``<name>`` of the catalog, and return one row count
    per source, counted on the published tables."""
    src = Sources(spark, root, fmt)
    published = {}
    for name in SOURCE_NAMES:
        path = os.path.join(publish_root, name)
        publish_table(src[name], name, path=path)
        published[name] = spark.read.parquet(path)
    for name in published:
        name_table(spark, name, os.path.join(publish_root, name))
    return source_row_counts(published)


@dataclass
class QualityOutcome:
    report: DataFrame
    gate: dict
    quarantine_path: str | None
    report_path: str | None


def quality_report_json(report: DataFrame, run_timestamp: datetime) -> DataFrame:
    """The nested JSON report as one row: timestamp, status summary and the six checks
    in their standard order."""
    order = F.array_position(F.array(*[F.lit(t) for t in quality.CHECK_ORDER]), F.col("test"))
    rows = report.select(F.struct(order.alias("o"), "test", "status", "count", "detail").alias("r"))
    return rows.agg(
        F.sort_array(F.collect_list("r")).alias("_tests"),
        F.count_if(F.col("r.status") == "PASS").alias("_pass"),
        F.count_if(F.col("r.status") == "FLAGGED").alias("_flagged"),
        F.count_if(F.col("r.status") == "FAIL").alias("_fail"),
    ).select(
        F.lit(run_timestamp.astimezone(timezone.utc).isoformat()).alias("run_timestamp"),
        F.struct(F.col("_pass").alias("pass"), F.col("_flagged").alias("flagged"), F.col("_fail").alias("fail")).alias("summary"),
        F.transform(
            "_tests",
            lambda t: F.struct(t["test"].alias("test"), t["status"].alias("status"), t["count"].alias("count"), t["detail"].alias("detail")),
        ).alias("tests"),
    )


def materialised_report(
    usage: DataFrame, accounts: DataFrame, contracts: DataFrame, health: DataFrame, cfg: HealthConfig
) -> DataFrame:
    """The six-row quality report, computed once and checkpointed to the shared folder,
    so the gate, the JSON export and the caller do not each re-scan the sources."""
    checkpoint_root(usage.sparkSession)
    return quality.dq_report(usage, accounts, contracts, health, cfg).checkpoint(eager=True)


def data_quality_run(
    sources: Sources,
    output_dir: str | None,
    run_timestamp: datetime,
    cfg: HealthConfig = DEFAULT,
) -> QualityOutcome:
    """Run the six checks: write the quarantine CSV (every offending row, tagged by
    check) and the JSON report under ``output_dir``, and decide the gate."""
    u, a, c, h = (sources[t] for t in ("usage_logs", "accounts", "contracts", "health_snapshots"))
    report = materialised_report(u, a, c, h, cfg)
    q_path = r_path = None
    if output_dir is not None:
        q_path = export_csv(quality.quarantine_all(u, a, c, h, cfg), os.path.join(output_dir, "quarantine"))
        r_path = export_json(quality_report_json(report, run_timestamp).coalesce(1), os.path.join(output_dir, "report"))
    gate = quality.dq_gate(report).first().asDict()
    return QualityOutcome(report=report, gate=gate, quarantine_path=q_path, report_path=r_path)


def failing_checks(report: DataFrame) -> list[str]:
    return [r["test"] for r in report.where(F.col("status") == "FAIL").select("test").collect()]


STAGES = ("active_contracts", "monthly_consumption", "engagement_trend", "dimension_scores")
STAGE_ALIASES = {"dimension_scores": ("dimensions_with_arr",)}


def health_scoring_run(
    sources: Sources,
    publish_root: str,
    cfg: HealthConfig = DEFAULT,
    override: bool = False,
    export_dir: str | None = None,
) -> DataFrame:
    """Gate on data quality, then build, score, roll up and publish.

    Raises :class:`DataQualityError` naming the failing checks when the gate is not
    safe and ``override`` is off; nothing is published then. Otherwise publishes the
    staging tables, ``account_health_monthly`` (partitioned by month) and
    ``rep_health_monthly``, writes headed CSV copies of the last two, and returns the
    published account scores.
    """
    u, a, c, h = (sources[t] for t in ("usage_logs", "accounts", "contracts", "health_snapshots"))
    report = materialised_report(u, a, c, h, cfg)
    gate = quality.dq_gate(report).first()
    if not gate["safe"]:
        failing = failing_checks(report)
        if not override:
            raise DataQualityError(f"data-quality gate failed: {', '.join(failing)}")
        log.warning("data-quality gate failed (%s); continuing because override is set", ", ".join(failing))

    chain = ScoreChain(sources, cfg)
    spark = u.sparkSession

    def stage(name: str, partition_by: list[str] | None = None, also: tuple[str, ...] = ()) -> DataFrame:
        # Publish a stage, then let later stages read the published table: the fact
        # table is scanned once, and the lineage is cut at every stage. ``also`` names
        # the chain's wider forms of the same stage, which the table replaces too (the
        # rollups then look ARR up in the published active contracts).
        path = os.path.join(publish_root, name)
        publish_table(getattr(chain, name), name, path=path, partition_by=partition_by)
        df = spark.read.parquet(path)
        for n in (name, *also):
            chain.__dict__[n] = df
        return df

    for name in STAGES:
        stage(name, also=STAGE_ALIASES.get(name, ()))
    ahm = stage("account_health_monthly", partition_by=["month"], also=("scores_with_arr",)).select(*AHM_COLUMNS)
    chain.__dict__["account_health_monthly"] = chain.__dict__["scores_with_arr"] = ahm
    rep = stage("rep_health_monthly").select(*REP_COLUMNS)
    for name in (*STAGES, "account_health_monthly", "rep_health_monthly"):
        name_table(spark, name, os.path.join(publish_root, name))
    if export_dir is not None:
        export_csv(ahm, os.path.join(export_dir, "account_health_monthly_csv"))
        export_csv(rep, os.path.join(export_dir, "rep_health_monthly_csv"))
    return ahm


#: The dashboard's views, and the columns of each that add up to accounts, accounts at risk and
#: churning accounts.
DASHBOARD_VIEWS = {
    "accounts": ("1", "int(health_score < {at_risk_below})", "int(health_status = 'Churning')"),
    "reps": ("total_accounts", "accounts_at_risk", "accounts_churning"),
    "portfolio": ("account_count", "accounts_at_risk", "churning"),
}


def dashboard_view(spark: SparkSession, view: str, month: date) -> DataFrame:
    """One month of a view, as the last refresh stored it; nothing is scored."""
    return spark.table(f"dashboard_{view}").where(F.col("month") == F.lit(month)).drop("month")


def dashboard_refresh(sources: Sources, publish_root: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Score once and publish the views ``accounts``, ``reps`` and ``portfolio`` for all months.

    They are stored in order of months under ``publish_root``, which should be new for each run, and can be
    read as ``dashboard_<view>`` once all three are complete; until then the names stand for the
    earlier refresh. Returns counts for each view and month of the period, taken from the stored
    tables.
    """
    chain = ScoreChain(sources, cfg)
    accounts = sources["accounts"]
    spark = accounts.sparkSession
    path = os.path.join(publish_root, "scores")
    publish_table(chain.scores_with_arr, "scores", path=path)
    scores = spark.read.parquet(path)
    views = {
        "accounts": reports.account_details(scores, accounts, sources["contracts"], cfg),
        "reps": scoring.rep_health_monthly(scores, chain.active_contracts, sources["csm_reps"], cfg),
        "portfolio": reports.status_groups(scores, cfg),
    }
    for view, table in views.items():
        # Files hold few months each, so one month's report skips the others by their statistics.
        publish_table(table.hint("rebalance", "month").sortWithinPartitions("month"), view, path=os.path.join(publish_root, view))
    for view in views:
        name_table(spark, f"dashboard_{view}", os.path.join(publish_root, view))

    counts = None
    for view, sums in DASHBOARD_VIEWS.items():
        totals = [F.sum(F.expr(s.format(at_risk_below=cfg.at_risk_below))).alias(n) for s, n in zip(sums, ("accounts", "at_risk", "churning"), strict=True)]
        found = spark.table(f"dashboard_{view}").groupBy(F.lit(view).alias("view"), "month").agg(F.count("*").alias("row_count"), *totals)
        counts = found if counts is None else counts.unionByName(found)
    months = F.sequence(F.lit(cfg.first_month), F.lit(cfg.last_month), F.expr("interval 1 month"))
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, views))).alias("view"), F.lit(1)).select("view", F.explode(months).alias("month"))
    return every.join(counts, ["view", "month"], "left").fillna(0)


def now_utc() -> datetime:
    return datetime.now(timezone.utc)
