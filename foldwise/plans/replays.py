"""Bandit replay jobs: nested match logs to flat rounds, action sequences and the
latest episode per agent.

An episode is one row whose ``steps`` holds rounds x agents; every per-episode
feature is computed with array expressions inside that row, so flattening is a
narrow transformation with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.sources.tables import load, readable_episodes


def flat_steps(eps: DataFrame) -> DataFrame:
    """One row per (episode, round >= 1, agent) with action, running and per-round
    reward, and the pulled arm's payout level from agent 0's previous round."""
    steps = F.col("steps")

    def per_agent(r: Column):
        cur = steps[r]
        prev = steps[r - 1]

        def row(a: Column):
            s = cur[a]
            prev_total = F.when(r == 1, F.lit(0)).otherwise(prev[a]["reward"])
            thr = F.element_at(prev[0]["observation"]["thresholds"], s["action"] + 1)
            return F.struct(r.alias("round"), a.alias("agent"), s["action"].alias("action"),
                            s["reward"].alias("total_reward"),
                            (s["reward"] - prev_total).alias("reward"), thr.alias("threshold"))
        return F.transform(F.sequence(F.lit(0), F.size(cur) - 1), row)

    rounds = F.when(F.size(steps) > 1, F.flatten(F.transform(F.sequence(F.lit(1), F.size(steps) - 1),
                                                                per_agent)))
    return eps.select("episode_id", F.inline(rounds))


def replay_flatten_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable episodes (each id once) as one row per episode, round and agent."""
    out = flat_steps(readable_episodes(spark, data_dir))
    return out.select("episode_id", F.col("round").cast("int"), F.col("agent").cast("int"), "action",
                      "total_reward", "reward", "threshold")


def write_flat_steps(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Write the flat table as Parquet and return how many episodes were unreadable."""
    replay_flatten_steps(spark, data_dir).write.mode("overwrite").parquet(out_dir)
    return load(spark, data_dir, "episodes").where(F.col("steps").isNull()).select(
        "episode_id").distinct().count()


REPLAY_FLATTEN_STEPS_SQL = """
WITH e AS (SELECT DISTINCT ON (episode_id) episode_id, steps FROM episodes WHERE steps IS NOT NULL),
r AS (SELECT episode_id, steps, unnest(range(1, len(steps))) AS rnd FROM e),
a AS (SELECT episode_id, steps, rnd, unnest(range(len(steps[rnd + 1]))) AS agent FROM r)
SELECT episode_id, CAST(rnd AS INTEGER) AS round, CAST(agent AS INTEGER) AS agent,
  steps[rnd + 1][agent + 1].action AS action, steps[rnd + 1][agent + 1].reward AS total_reward,
  steps[rnd + 1][agent + 1].reward - CASE WHEN rnd = 1 THEN 0 ELSE steps[rnd][agent + 1].reward END AS reward,
  steps[rnd][1].observation.thresholds[steps[rnd + 1][agent + 1].action + 1] AS threshold
FROM a
"""


def longest_run(arr: Column) -> Column:
    """Length of the longest stretch of equal consecutive elements (0 when empty)."""
    init = F.struct(F.lit(None).cast("int").alias("prev"), F.lit(0).alias("cur"), F.lit(0).alias("best"))

    def step(acc, x):
        cur = F.when(acc["prev"].isNotNull() & (acc["prev"] == x), acc["cur"] + 1).otherwise(F.lit(1))
        return F.struct(x.alias("prev"), cur.alias("cur"), F.greatest(acc["best"], cur).alias("best"))
    return F.aggregate(arr, init, step)["best"]


def action_sequences(eps: DataFrame) -> DataFrame:
    """Each agent's actions over rounds 1..last, in round order."""
    steps = F.col("steps")
    agents = F.sequence(F.lit(0), F.size(steps[0]) - 1)
    seqs = F.transform(agents, lambda a: F.struct(
        a.alias("agent"),
        F.filter(F.transform(F.sequence(F.lit(1), F.size(steps) - 1), lambda r: steps[r][a]["action"]),
                 lambda x: x.isNotNull()).alias("actions")))
    return eps.where(F.size(steps) > 1).select("episode_id", F.inline(seqs))


def replay_filter_sequences(spark: SparkSession, data_dir: str, length: int = 399,
                            max_run: int = 100) -> DataFrame:
    """Agent sequences of exactly ``length`` actions whose longest repeat is under
    ``max_run``."""
    s = action_sequences(readable_episodes(spark, data_dir)).withColumn(
        "longest_run", longest_run(F.col("actions")).cast("int"))
    keep = (F.size("actions") == length) & (F.col("longest_run") < max_run)
    return s.where(keep).select("episode_id", F.col("agent").cast("int"), "longest_run")


REPLAY_FILTER_SEQUENCES_SQL = """
WITH e AS (SELECT DISTINCT ON (episode_id) episode_id, steps FROM episodes WHERE steps IS NOT NULL AND len(steps) > 1),
a AS (SELECT episode_id, steps, unnest(range(len(steps[1]))) AS agent FROM e),
r AS (SELECT episode_id, agent, rnd, steps[rnd + 1][agent + 1].action AS act
      FROM (SELECT *, unnest(range(1, len(steps))) AS rnd FROM a)),
v AS (SELECT * FROM r WHERE act IS NOT NULL),
c AS (SELECT *, CASE WHEN lag(act) OVER w IS NULL OR lag(act) OVER w <> act THEN 1 ELSE 0 END AS chg
      FROM v WINDOW w AS (PARTITION BY episode_id, agent ORDER BY rnd)),
g AS (SELECT *, sum(chg) OVER (PARTITION BY episode_id, agent ORDER BY rnd
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM c),
l AS (SELECT episode_id, agent, run, count(*) AS len FROM g GROUP BY ALL),
s AS (SELECT episode_id, agent, max(len) AS longest_run, sum(len) AS n FROM l GROUP BY ALL)
SELECT episode_id, CAST(agent AS INTEGER) AS agent, CAST(longest_run AS INTEGER) AS longest_run FROM s
WHERE n = 399 AND longest_run < 100
"""


def replay_latest_per_submission(spark: SparkSession, data_dir: str, min_rounds: int = 100
                                 ) -> DataFrame:
    """Each submission's newest readable episode (ties to the larger id), kept when it
    has at least ``min_rounds`` rounds."""
    eps = readable_episodes(spark, data_dir).select(
        "episode_id", "create_time", F.size("steps").alias("n_rounds"),
        F.explode(F.array_distinct("submission_ids")).alias("submission_id"))
    latest = eps.groupBy("submission_id").agg(
        F.max(F.struct("create_time", "episode_id", "n_rounds")).alias("__e"))
    return latest.select("submission_id", "__e.episode_id", "__e.create_time",
                         F.col("__e.n_rounds").cast("int").alias("n_rounds")).where(
        F.col("n_rounds") >= min_rounds)


REPLAY_LATEST_PER_SUBMISSION_SQL = """
WITH e AS (SELECT DISTINCT ON (episode_id) episode_id, create_time, len(steps) AS n_rounds, submission_ids
           FROM episodes WHERE steps IS NOT NULL),
s AS (SELECT DISTINCT episode_id, create_time, n_rounds, unnest(submission_ids) AS submission_id FROM e),
r AS (SELECT *, row_number() OVER (PARTITION BY submission_id ORDER BY create_time DESC, episode_id DESC) AS k FROM s)
SELECT submission_id, episode_id, create_time, CAST(n_rounds AS INTEGER) AS n_rounds FROM r
WHERE k = 1 AND n_rounds >= 100
"""


JOBS = [
    "replay_flatten_steps",
    "replay_filter_sequences",
    "replay_latest_per_submission",
]


# ---------------------------------------------------------------- per-arm state

DECAY = 0.97


def arm_history(flat: DataFrame, decay: float = DECAY, recent: int = 10) -> DataFrame:
    """Running per-arm state of both agents, one row per (episode, round, agent) for
    the arm that agent pulled, after both pulls of the round are counted.

    For the pulled arm: own pulls, successes ``s`` and failures ``f``, the other
    agent's pulls ``o`` and ``t = s + f + o``; the discounted cumulative success
    (running sum of reward * decay^t over own pulls) and ``s * decay^t``; the own
    success ratio and the other's pull ratio ``o / (round + 1)``; how many rounds in a
    row the other agent has pulled this arm; three estimates of the arm's value;
    pulls of the arm by each agent in the last ``recent`` rounds, the mean of the
    agent's last ``recent`` rewards on it; and, as target, the arm's payout level.

    Every window is partitioned by episode (and arm or agent), so a task holds at most
    one match; all windows on (episode, arm) share one sort.
    """
    d = F.lit(decay)
    me0 = F.col("agent") == 0
    by_arm = Window.partitionBy("episode_id", "action").orderBy("round")
    upto = by_arm.rangeBetween(Window.unboundedPreceding, 0)
    last_n = by_arm.rangeBetween(-(recent - 1), 0)
    x = flat.withColumns({
        "__n0": F.sum(me0.cast("int")).over(upto),
        "__n1": F.sum((~me0).cast("int")).over(upto),
        "__s0": F.sum(F.when(me0, F.col("reward")).otherwise(0)).over(upto),
        "__s1": F.sum(F.when(~me0, F.col("reward")).otherwise(0)).over(upto),
        "__r0": F.sum(me0.cast("int")).over(last_n),
        "__r1": F.sum((~me0).cast("int")).over(last_n),
    })
    own_n = F.when(me0, F.col("__n0")).otherwise(F.col("__n1"))
    x = x.withColumns({
        "own_pulls": own_n,
        "successes": F.when(me0, F.col("__s0")).otherwise(F.col("__s1")),
        "other_pulls": F.when(me0, F.col("__n1")).otherwise(F.col("__n0")),
        "recent_own_pulls": F.when(me0, F.col("__r0")).otherwise(F.col("__r1")),
        "recent_other_pulls": F.when(me0, F.col("__r1")).otherwise(F.col("__r0")),
    }).withColumn("failures", F.col("own_pulls") - F.col("successes"))
    x = x.withColumn("total_pulls", F.col("successes") + F.col("failures") + F.col("other_pulls"))
    dt = F.pow(d, F.col("total_pulls"))
    own_arm = Window.partitionBy("episode_id", "agent", "action").orderBy("round")
    x = x.withColumns({
        "disc_cum_success": F.sum(F.col("reward") * dt).over(
            own_arm.rowsBetween(Window.unboundedPreceding, 0)),
        "disc_total_success": F.col("successes") * dt,
        "recent_reward": F.coalesce(F.avg("reward").over(own_arm.rowsBetween(-(recent - 1), 0)), F.lit(0.0)),
    })
    # Run length of each agent's current choice, then the other agent's run on this arm.
    by_agent = Window.partitionBy("episode_id", "agent").orderBy("round")
    changed = (F.lag("action").over(by_agent) != F.col("action")) | F.lag("action").over(by_agent).isNull()
    runs = (flat.select("episode_id", "round", "agent", "action")
            .withColumn("__new", changed.cast("int"))
            .withColumn("__run", F.sum("__new").over(by_agent.rowsBetween(Window.unboundedPreceding, 0))))
    runs = runs.withColumn("__len", F.row_number().over(
        Window.partitionBy("episode_id", "agent", "__run").orderBy("round")))
    other = runs.select("episode_id", "round", (1 - F.col("agent")).alias("agent"),
                        F.col("action").alias("__other_action"), F.col("__len").alias("__other_len"))
    x = x.join(other, ["episode_id", "round", "agent"], "left")
    x = x.withColumn("repeat", F.when(F.col("__other_action") == F.col("action"), F.col("__other_len"))
                     .otherwise(F.lit(0)))
    s, f, o, t = (F.col(c) for c in ("successes", "failures", "other_pulls", "total_pulls"))
    base = s - f + o - F.when(o > 0, F.lit(1.5)).otherwise(F.lit(0.0))
    own_ratio = F.coalesce(F.try_divide(s, s + f), F.lit(0.0))
    x = x.withColumns({
        "own_ratio": own_ratio,
        "other_ratio": o / (F.col("round") + 1),
        "estimate_1": base / t,
        "estimate_2": (base + F.col("repeat")) / t * dt,
        "estimate_3": own_ratio * dt,
    })
    return x.select("episode_id", "round", "agent", F.col("action").alias("arm"), "own_pulls",
                    "successes", "failures", "other_pulls", "total_pulls", "disc_cum_success",
                    "disc_total_success", "own_ratio", "other_ratio", "repeat", "estimate_1",
                    "estimate_2", "estimate_3", "recent_own_pulls", "recent_other_pulls",
                    "recent_reward", F.col("threshold").alias("target"))


def replay_arm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the bandit model: per-arm running state over each readable match."""
    return arm_history(flat_steps(readable_episodes(spark, data_dir)))
