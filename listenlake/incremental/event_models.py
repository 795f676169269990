"""Materialized event models, written by full builds, the nightly job and the streaming job."""

import uuid
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from listenlake.incremental.episodes import EpisodeMart
from listenlake.incremental.fact import DailyFact
from listenlake.incremental.sessions import ListenerMart, NumberedSessions
from listenlake.models import staging
from listenlake.operators.joins import lookup
from listenlake.session import run_timed, run_concurrently
from listenlake.sources.journal import Journal
from listenlake.sources.location import Location
from listenlake.sources.tables import LogTable, truncate

# The two phases of a rebuild: parsing all raw rows, and computing the marts from all parsed rows.
_PARSE, _MARTS = "parse", "marts"


class _UpdateState(NamedTuple):
    """The state of a model update: its token, the last raw load included and a completion flag."""

    token: str
    through: str | None
    done: bool = False


class EventModels:
    """The parsed events, the fact table, the sessions and both KPI marts.

    Parsed rows are materialized so that each payload is parsed once and the staging views scan
    typed columns. Every update is journaled before it starts and again when it completes. An
    interrupted update is resumed, with the same rows and token, before the next one begins.
    """

    def __init__(self, root: Location):
        self.parsed = LogTable(
            root / "staging" / "parsed_events", staging.PARSED_EVENTS_SCHEMA
        )
        self.recovered = LogTable(
            root / "staging" / "recovered_events",
            f"{staging.PARSED_EVENTS_SCHEMA}, origin string",
        )
        self.sessions = NumberedSessions(root / "intermediate" / "sessions")
        self.fact = DailyFact(root / "marts" / "fact_user_events")
        self.listeners = ListenerMart(root / "marts" / "mart_user_session_metrics")
        self.episodes = EpisodeMart(root / "marts" / "mart_top_episodes")
        self._steps = Journal(root / "progress")

    def parsed_events(self) -> DataFrame:
        """Return all parsed rows, with recovered events replacing their quarantined rows."""
        if not any(self.recovered.tokens()):
            return staging.restore_raw_timestamp(self.parsed.read())
        valid_df = self.parsed.read().filter(isnull("issue_type"))
        invalid_and_recovered_df = self._still_invalid().union(self.recovered.read())
        return staging.restore_raw_timestamp(
            valid_df.union(invalid_and_recovered_df.drop("origin"))
        )

    def rebuild(
        self, raw_df: DataFrame, last_load_token: str | None
    ) -> dict[str, float]:
        """Rebuild all models from raw rows up to a given load; return elapsed seconds per mart.

        The result depends only on the raw rows, so recovered events are quarantined again.
        """
        self.invalidate()
        self.parsed.replace(_parse_for_storage(raw_df), _PARSE)
        truncate(self.recovered.location)
        self._steps.append(_UpdateState(_MARTS, last_load_token))
        return self._rebuild_marts(last_load_token)

    def invalidate(self) -> None:
        """Mark the models as out of sync with the raw table to force a rebuild."""
        self._steps.append(_UpdateState(_PARSE, None))

    def catch_up(self, raw_table: LogTable) -> bool:
        """Bring the models up to date with the raw table; return whether an update was needed.

        Run a full rebuild if the models were never built or the raw table has since been reloaded.
        """
        for table in (raw_table, self.parsed, self.recovered):
            table.commits.recover()
        last_state = self._last_step()
        new_loads = _loads_after(raw_table, last_state.through)
        if new_loads is None or last_state.token == _PARSE:
            last_load_token = next(raw_table.tokens(), None)
            self.rebuild(raw_table.read(), last_load_token)
            return True
        if not last_state.done:
            self._finish(last_state)
            self.catch_up(raw_table)
            return True
        if new_loads:
            self._add(
                _parse_for_storage(raw_table.read_commits(new_loads)),
                self.parsed,
                new_loads[0],
            )
        return bool(new_loads)

    def recoverable(self, repairs: staging.Repairs) -> DataFrame:
        """Reparse quarantined rows and return those that are valid after repair, without writing."""
        quarantined_df = self._still_invalid().select("data", "origin")
        return staging.parse_events(quarantined_df, repairs=repairs).filter(
            isnull("issue_type")
        )

    def replay(self, repairs: staging.Repairs) -> DataFrame:
        """Ingest quarantined rows that are valid after repair, and return them as staged events.

        The models must be up to date. Replay is idempotent: each row is recovered at most once.
        """
        valid_df = self.recoverable(repairs).hint("rebalance")
        token = self._add(valid_df, self.recovered, self._last_step().through)
        return staging.select_valid_events(self.recovered.read_commits([token]))

    def erase(self, user_ids_df: DataFrame) -> None:
        """Delete the given users from the parsed rows and all models, which must be up to date.

        If interrupted, the marts are rebuilt from the remaining parsed rows on the next catch-up.
        """
        state = _UpdateState(_MARTS, self._last_step().through)
        self._steps.append(state)
        for table in (self.parsed, self.recovered):
            table.commits.remove(user_ids_df)

        def erase_sessions() -> None:
            self.sessions.remove(user_ids_df)
            self.listeners.rebuild(self.sessions)

        erase_fact = partial(
            self.fact.erase,
            user_ids_df,
            staging.select_valid_events_with_raw_timestamp(self.parsed_events()),
        )
        erase_plays = partial(self.episodes.erase, user_ids_df)
        run_concurrently(self.fact.spark, [erase_fact, erase_sessions, erase_plays])
        self._steps.append(state._replace(done=True))

    def _still_invalid(self) -> DataFrame:
        parsed_df = self.parsed.commits.read().withColumnRenamed("commit", "origin")
        invalid_df = parsed_df.filter(isnotnull("issue_type"))
        join_keys = ["origin", "data"]
        return lookup(
            invalid_df, self.recovered.read().select(*join_keys), join_keys, "left_anti"
        )

    def _rebuild_marts(self, last_load_token: str | None) -> dict[str, float]:
        events_df = staging.select_valid_events_with_raw_timestamp(self.parsed_events())

        def rebuild_listeners() -> None:
            self.sessions.rebuild(events_df)
            self.listeners.rebuild(self.sessions)

        jobs = {
            "fact_user_events": partial(self.fact.rebuild, events_df),
            "mart_top_episodes": partial(self.episodes.rebuild, events_df),
            "mart_user_session_metrics": rebuild_listeners,
        }
        elapsed_seconds = run_timed(self.fact.spark, jobs)
        self._steps.append(_UpdateState(_MARTS, last_load_token, done=True))
        return elapsed_seconds

    def _last_step(self) -> _UpdateState:
        return _UpdateState(*self._steps.latest() or (_PARSE, None))

    def _add(
        self, parsed_df: DataFrame, table: LogTable, last_load_token: str | None
    ) -> str:
        state = _UpdateState(f"update-{uuid.uuid4().hex}", last_load_token)
        self._steps.append(state)
        table.append(parsed_df, state.token)
        self._update_marts(table, state)
        return state.token

    def _finish(self, state: _UpdateState) -> None:
        """Resume an interrupted update, or roll it back if it has not committed any rows."""
        committed_tables = [
            table for table in (self.parsed, self.recovered) if table.has(state.token)
        ]
        if state.token == _MARTS:
            self._rebuild_marts(state.through)
        elif committed_tables:
            self._update_marts(committed_tables[0], state)
        else:
            self._steps.append(
                next(
                    entry
                    for entry in self._steps.newest_first()
                    if _UpdateState(*entry).done
                )
            )

    def _update_marts(self, table: LogTable, state: _UpdateState) -> None:
        events_df = staging.select_valid_events_with_raw_timestamp(
            staging.restore_raw_timestamp(table.read_commits([state.token]))
        )

        def update_listeners() -> None:
            self.sessions.add_events(events_df, state.token)
            self.listeners.refresh(self.sessions, events_df, state.token)

        update_episodes = partial(self.episodes.add_events, events_df, state.token)
        update_fact = partial(self.fact.upsert, events_df)
        run_concurrently(table.spark, [update_fact, update_listeners, update_episodes])
        self._steps.append(state._replace(done=True))


def _parse_for_storage(raw_df: DataFrame) -> DataFrame:
    return staging.compact_parsed_rows(
        staging.drop_valid_payloads(staging.parse_events(raw_df))
    )


def _loads_after(raw_table: LogTable, token: str | None) -> list[str] | None:
    """Return load tokens after `token`, newest first; None if it is no longer in the raw table."""
    newer_tokens = []
    for load_token in raw_table.tokens():
        if load_token == token:
            return newer_tokens
        newer_tokens.append(load_token)
    return newer_tokens if token is None else None
