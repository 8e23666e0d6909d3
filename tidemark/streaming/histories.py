"""Keyed histories: results that depend on each key's earlier events, kept right when events come late.

Whether a poll brings a change, or a new extraction, depends on the polls before it. The state
store holds every key's events by day, each with the value that was carried to it from the events
before. A late event is put in its place and the carried value is worked out anew from there,
only until it is again what it was; a micro-batch thus reads and writes the days it touches and
hands over the results it alters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidemark.sources.status import FAILED, UNREADABLE


class Event(NamedTuple):
    """An event: its time as text that sorts by time, its id, what counts of it, and the value carried to it."""

    at: str
    id: int
    fact: str | None
    before: str | None = None


def event_time(col: str) -> Column:
    """A timestamp as text that sorts by time; its first ten characters are the day."""
    return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")


class History(StatefulProcessor):
    """Carries a value through each key's events in the order of their time, then id.

    Input rows have ``at``, ``id`` and ``fact``. An event delivered again (same time and id) counts
    once. Subclasses say what value leaves an event and which rows a touched day gives.
    """

    def after(self, before: str | None, fact: str | None) -> str | None:
        """The value carried on from an event."""
        raise NotImplementedError

    def results(self, key: tuple, day: str, events: list[Event], altered: list[Event]) -> Iterator[Row]:
        """Rows for a day of which the ``altered`` events are new or got another value."""
        raise NotImplementedError

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._known = handle.getValueState("known_days", "days array<string>")
        self._days = handle.getMapState(
            "events", "day string",
            "at array<string>, id array<bigint>, fact array<string>, before array<string>, carried string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        arrived: dict[str, dict[tuple[str, int], str | None]] = {}
        for row in rows:
            arrived.setdefault(row.at[:10], {}).setdefault((row.at, row.id), row.fact)
        known = set(self._known.get()[0]) if self._known.exists() else set()
        days = sorted(known | arrived.keys())
        if len(days) > len(known):
            self._known.update((days,))

        settled = True  # the value carried out of the day before is what it was
        for place, day in enumerate(days):
            if settled and day not in arrived:
                continue
            carried = self._days.getValue((days[place - 1],))[4] if place else None
            events, left_with = self._read(day) if day in known else ([], None)
            old = {(e.at, e.id): e for e in events}
            facts = arrived.get(day, {}) | {place_: e.fact for place_, e in old.items()}
            events, altered = [], []
            for at, number in sorted(facts):
                event = Event(at, number, facts[at, number], carried)
                events.append(event)
                if old.get((at, number)) != event:
                    altered.append(event)
                carried = self.after(carried, event.fact)
            settled = carried == left_with
            if altered:
                self._days.updateValue((day,), (*(list(column) for column in zip(*events)), carried))
                yield from self.results(key, day, events, altered)

    def _read(self, day: str) -> tuple[list[Event], str | None]:
        at, number, fact, before, carried = self._days.getValue((day,))
        return [Event(*values) for values in zip(at, number, fact, before)], carried

    def close(self) -> None:
        pass


def follow(events: DataFrame, key: str, history: History, columns: str) -> DataFrame:
    """The stream of altered results of each key's history, with the given output columns."""
    return events.groupBy(key).transformWithState(history, columns, "Update", "None")


def _is_content(fact: str | None) -> bool:
    return fact not in (None, FAILED, UNREADABLE)


class ContentHistory(History):
    """Carries the hash of the last readable report; gives each altered poll with its hash and the one before."""

    COLUMNS = "endpoint string, poll_id bigint, at string, content_hash string, hash_before string"

    def after(self, before, fact):
        return fact if _is_content(fact) else before

    def results(self, key, day, events, altered):
        for e in altered:
            yield Row(endpoint=key[0], poll_id=e.id, at=e.at, content_hash=e.fact, hash_before=e.before)


class HealthHistory(ContentHistory):
    """Gives the counts of every day that a micro-batch alters."""

    COLUMNS = ("endpoint string, day string, polls bigint, failed bigint, unreadable bigint, "
               "distinct_reports bigint, changes bigint")

    def results(self, key, day, events, altered):
        facts = [e.fact for e in events]
        yield Row(endpoint=key[0], day=day, polls=len(events), failed=facts.count(FAILED),
                  unreadable=facts.count(UNREADABLE), distinct_reports=len({f for f in facts if _is_content(f)}),
                  changes=sum(_is_content(e.fact) and e.fact != e.before for e in events))


class FinishHistory(History):
    """Carries the stored finish time; gives each altered poll with its decision.

    The fact of a poll is its normalised finish, blank where the finish stands for "no time", and
    NULL where the poll tells nothing.
    """

    COLUMNS = "poll_id bigint, endpoint string, at string, decision string, stored_before string"

    def __init__(self, force: bool = False):
        self.force = force

    def _loads(self, before: str | None, fact: str | None) -> bool:
        return fact is not None and (self.force or not fact or before is None or fact > before)

    def after(self, before, fact):
        return fact if fact and self._loads(before, fact) else before

    def results(self, key, day, events, altered):
        for e in altered:
            yield Row(poll_id=e.id, endpoint=key[0], at=e.at,
                      decision="load" if self._loads(e.before, e.fact) else "wait", stored_before=e.before)
