"""Saved replay state: resume a stopped inventory replay where it left off.

Each completed step stores its replayed rows as a committed version keyed by
the last applied ``seq`` (see ``tidewater.sources.committed``). Nothing is
overwritten: a step interrupted half-way is never committed, and a repeated
step commits a newer copy of the same rows, so the state never holds
duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import replay as rp
from tidewater.sources.committed import commits, read_committed, write_version

# Stored columns of the replayed rows; fixed so that a state with no rows left
# (every name removed) still reads back.
STATE_SCHEMA = ("name string, price double, quantity long, category string, fromCity string, "
                "isAvailable boolean, views long, update_count long")
_KEY = ("applied_through",)


def save_state(rows: DataFrame, state_dir: str, applied_through: int) -> None:
    """Store replayed rows as the state after the changes up to ``applied_through``."""
    typed = rows.select(*[F.col(c).cast(t) for c, t in
                          (part.split() for part in STATE_SCHEMA.split(", "))])
    write_version(typed, state_dir, {"applied_through": applied_through})


def last_applied(spark: SparkSession, state_dir: str) -> int | None:
    """The last committed ``seq``, or None when nothing was saved yet."""
    done = commits(spark, state_dir)
    return None if done is None else done.agg(F.max("applied_through")).first()[0]


def load_state(spark: SparkSession, state_dir: str, applied_through: int) -> DataFrame:
    """The saved rows after the changes up to ``applied_through``."""
    rows = read_committed(spark, state_dir, STATE_SCHEMA, _KEY)
    return rows.where(F.col("applied_through") == applied_through).drop("applied_through")


def replay_until(snapshot: DataFrame, changes: DataFrame, state_dir: str,
                 upto_seq: int) -> DataFrame:
    """Replay the changes with ``seq <= upto_seq`` from the snapshot and save the state."""
    save_state(rp.replay(snapshot, changes, upto_seq), state_dir, upto_seq)
    return load_state(snapshot.sparkSession, state_dir, upto_seq)


def resume_replay(snapshot: DataFrame, changes: DataFrame, state_dir: str) -> DataFrame:
    """Apply the changes after the last committed ``seq`` and save the new state.

    Without a saved state the replay starts from the snapshot. When no newer
    change exists the saved state is returned unchanged, so running the step
    again changes nothing.
    """
    spark = snapshot.sparkSession
    done = last_applied(spark, state_dir)
    state = rp.start_state(snapshot) if done is None else load_state(spark, state_dir, done)
    pending = changes if done is None else changes.where(F.col("seq") > done)
    newest = pending.agg(F.max("seq")).first()[0]
    if newest is None:
        return state
    save_state(rp.apply_summary(state, rp.summarize_log(pending)), state_dir, newest)
    return load_state(spark, state_dir, newest)
