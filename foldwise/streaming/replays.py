"""Per-arm bandit state kept current as match rounds stream in.

Rounds arrive as flat rows (episode, round, agent, action, reward).  The state of
one match is a handful of counters per arm, kept by ``applyInPandasWithState``
keyed by episode, so a task only ever holds the matches of its key range.  Each
batch is sorted by round; rounds at or before the last one applied are skipped,
so a replayed batch cannot count a pull twice.  After every round the best arm for
each agent is emitted, scored by the decayed posterior mean of its payout,
(s + 1) / (s + f + 2) * decay^t, where s and f are the agent's own successes and
failures on the arm and t the pulls of the arm by both agents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

from foldwise.plans.replays import DECAY

OUT_SCHEMA = "episode_id long, round int, agent int, best_arm int, best_score double"
STATE_SCHEMA = "last_round int, pulls array<int>, wins array<int>"


def _advance(n_arms: int, decay: float):
    def run(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.exists:
            last, pulls, wins = state.get
            pulls = np.array(pulls, dtype=np.int64).reshape(2, n_arms)
            wins = np.array(wins, dtype=np.int64).reshape(2, n_arms)
        else:
            last, pulls, wins = 0, np.zeros((2, n_arms), np.int64), np.zeros((2, n_arms), np.int64)
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True).sort_values(["round", "agent"])
        rows = rows[rows["round"] > last]
        out = []
        for rnd, g in rows.groupby("round", sort=True):
            for a, arm, rew in zip(g["agent"], g["action"], g["reward"]):
                pulls[a, arm] += 1
                wins[a, arm] += int(rew > 0)
            t = pulls.sum(axis=0)
            for a in (0, 1):
                s, f = wins[a], pulls[a] - wins[a]
                score = (s + 1.0) / (s + f + 2.0) * decay ** t
                best = int(np.argmax(score))
                out.append((key[0], int(rnd), a, best, float(score[best])))
            last = int(rnd)
        state.update((int(last), pulls.ravel().tolist(), wins.ravel().tolist()))
        yield pd.DataFrame(out, columns=["episode_id", "round", "agent", "best_arm", "best_score"])
    return run


def arm_state(rounds: DataFrame, n_arms: int = 100, decay: float = DECAY) -> DataFrame:
    """Best arm per (episode, round, agent) from running per-arm counters of a
    stream of flat rounds."""
    return rounds.groupBy("episode_id").applyInPandasWithState(
        _advance(n_arms, decay), OUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


class _FreshState:
    """Stand-in for a group's state when the whole history is one static group."""

    exists = False

    def update(self, value) -> None:
        self.value = value


def arm_state_batch(rounds: DataFrame, n_arms: int = 100, decay: float = DECAY) -> DataFrame:
    """The same per-round output computed on a static frame in one grouped pass."""
    step = _advance(n_arms, decay)

    def run(key, pdf):
        out = list(step(key, iter([pdf]), _FreshState()))
        return out[0] if out else pd.DataFrame(columns=["episode_id", "round", "agent", "best_arm", "best_score"])
    return rounds.groupBy("episode_id").applyInPandas(run, OUT_SCHEMA)
