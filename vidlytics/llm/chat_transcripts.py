"""Roles in raw chat transcripts, recovered by a hidden Markov model, and canonical turns.

The hidden state of a line is its speaker's role and whether a turn begins there.
What is seen of a line is the marker it opens with, if any (``User:``, ``### Response``),
whether a blank line stands before it, how it ends and how long it is. The model
learns from transcripts whose lines have roles; the Viterbi path then gives the most
likely roles of a whole transcript, also where markers are missing or misleading.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlytics.llm.batches import text_slices, texts_of

#: Markers that a model knows, most frequent first; any other counts as none.
MAX_MARKERS = 500
#: Least part of an opening's places that begin turns of one and the same role; below it, the opening is text.
MARKER_SHARE = 0.75
#: Weight of a value that was never seen with a state.
SMOOTHING = 0.5

# Words before a delimiter, or alone on their line behind a sign.
_MARKER = re.compile(r"\s*([#>*\[<|]+\s*)?([^\W\d_][\w ]{0,19}?)\s*(?::|\]|\|?>|(?(1)$|(?!)))\s*")

Line = tuple[str, dict[str, str]]


def read_lines(transcript: str) -> list[Line]:
    """The transcript's lines that aren't blank, each with what the model sees of it."""
    lines, blank = [], "start"
    for text in transcript.split("\n"):
        if not text.strip():
            blank = blank if blank == "start" else "yes"
            continue
        found = _MARKER.match(text)
        lines.append((text, {
            "marker": found[2].lower() if found else "",
            "blank": blank,
            "end": text.rstrip()[-1] if text.rstrip()[-1] in ".?!:" else "other",
            "length": str(min(len(text), 2000).bit_length()),
        }))
        blank = "no"
    return lines


@dataclass
class RoleModel:
    """States are (role, whether a turn begins); all weights are logarithms of probabilities.

    ``markers`` are the openings that name a turn's speaker and are no part of its text.
    """

    states: list[tuple[str, bool]]
    first: np.ndarray
    moves: np.ndarray
    seen: dict[tuple[str, str], np.ndarray]
    unseen: dict[str, np.ndarray]
    markers: set[str]

    def path(self, lines: list[Line]) -> list[tuple[str, bool]]:
        """The most likely states of all lines together."""
        best, back = self.first, []
        for i, (_, features) in enumerate(lines):
            if i:
                through = best[:, None] + self.moves
                back.append(through.argmax(axis=0))
                best = through.max(axis=0)
            best = best + sum(self.seen.get(item, self.unseen[item[0]]) for item in features.items())
        state, out = int(best.argmax()), []
        for previous in [*reversed(back), None]:
            out.append(self.states[state])
            state = int(previous[state]) if previous is not None else state
        return out[::-1]


def fit_roles(labelled: DataFrame, transcript: str = "transcript", roles: str = "roles") -> RoleModel:
    """Learn from transcripts with a role for each line that isn't blank: NULL where a line goes on with its turn, empty where one of an unknown speaker begins.

    Tasks count what they see; the driver receives one number for each pair of
    states and for each feature value and state. Transcripts whose number of roles
    differs from their lines are left out, as are NULL ones; so are the lines of
    unknown speakers.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, str, str]] = Counter()
        for batch in text_slices(batches):
            for whole, names in zip(texts_of(batch), batch["roles"].to_pylist(), strict=True):
                lines = read_lines(whole)
                if not names or len(names) != len(lines) or names[0] is None:
                    continue
                before: str | None = ""
                role = ""
                for (text, features), name in zip(lines, names, strict=True):
                    role = name if name is not None else role
                    if not role:
                        before = None
                        continue
                    state = f"{'+' if name is not None else '-'}{role}"
                    if before is not None:
                        counts["", before, state] += 1
                    counts.update((feature, value, state) for feature, value in features.items())
                    if features["marker"] and (behind := _MARKER.match(text[_MARKER.match(text).end() :])):
                        counts["behind marker", behind[2].lower(), state] += 1
                    before = state
        if counts:
            yield pa.RecordBatch.from_pylist([{"feature": f, "value": v, "state": s, "n": n} for (f, v, s), n in counts.items()])

    rows = labelled.select(labelled[transcript].alias("text"), labelled[roles].alias("roles")).where("text IS NOT NULL")
    counted = rows.mapInArrow(count, "feature string, value string, state string, n long").groupBy("feature", "value", "state").agg(F.sum("n").alias("n"))
    openings = {row["value"] for row in counted.where("feature = 'marker'").groupBy("value").agg(F.sum("n").alias("n"))
               .orderBy(F.desc("n"), "value").limit(MAX_MARKERS).collect()}
    met = counted.where(~F.col("feature").isin("marker", "behind marker") | F.col("value").isin(*openings)).collect()
    kept = [row for row in met if row["feature"] != "behind marker"]
    places: dict[str, Counter[str]] = defaultdict(Counter)
    for row in met:
        if row["feature"] in ("marker", "behind marker"):
            places[row["value"]][row["state"] if row["feature"] == "marker" and row["state"][0] == "+" else "text"] += row["n"]
    markers = {value for value, n in places.items()
               if value and n.most_common(1)[0][0] != "text" and n.most_common(1)[0][1] >= MARKER_SHARE * n.total()}
    states = sorted({row["state"] for row in kept})
    tables: dict[str, dict[str, np.ndarray]] = defaultdict(lambda: defaultdict(lambda: np.full(len(states), SMOOTHING)))
    for row in kept:
        tables[row["feature"]][row["value"]][states.index(row["state"])] += row["n"]
    moves = np.array([tables[""][state] for state in ["", *states]])
    moves = np.log(moves / moves.sum(axis=1, keepdims=True))
    totals = {feature: sum(values.values()) + SMOOTHING for feature, values in tables.items()}
    return RoleModel(
        [(state[1:], state[0] == "+") for state in states], moves[0], moves[1:],
        {(feature, value): np.log(n / totals[feature]) for feature, values in tables.items() for value, n in values.items()},
        {feature: np.log(SMOOTHING / total) for feature, total in totals.items()}, markers)


def render_turns(turns: Iterable[tuple[str, str]]) -> str:
    """Turns in the canonical form: a role tag, the text, an end tag."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def parse_transcripts(transcripts: DataFrame, model: RoleModel, key: str = "conv_id", transcript: str = "transcript") -> DataFrame:
    """``key``, ``turns`` (array of ``role`` and ``text``) and ``rendered`` for every transcript.

    A turn's marker is taken off if the model has met it mostly at the start of one role's turns;
    the rest of its text stays as it is, without blank lines. NULL and blank
    transcripts have no turns. Repeated rows stay.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    def turns_of(text: str) -> list[tuple[str, str]]:
        turns: list[tuple[str, list[str]]] = []
        lines = read_lines(text) if shared.value.states else []
        for (line, features), (role, begins) in zip(lines, shared.value.path(lines) if lines else [], strict=True):
            if begins or not turns or turns[-1][0] != role:
                turns.append((role, []))
                if features["marker"] in shared.value.markers:
                    line = line[_MARKER.match(line).end() :]
            if line:
                turns[-1][1].append(line)
        return [(role, "\n".join(lines)) for role, lines in turns]

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            turns = [turns_of(text) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch["key"],
                 pa.array([[{"role": role, "text": text} for role, text in own] for own in turns],
                          pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                 pa.array(map(render_turns, turns), pa.string())],
                ["key", "turns", "rendered"])

    kind = transcripts.schema[key].dataType.simpleString()
    rows = transcripts.select(transcripts[key].alias("key"), transcripts[transcript].cast("string").alias("text"))
    return rows.mapInArrow(parse, f"key {kind}, turns array<struct<role: string, text: string>>, rendered string").withColumnRenamed("key", key)
