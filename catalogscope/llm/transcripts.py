"""Chat transcripts parsed into turns and written in one canonical format.

Transcripts mark their speakers in many ways, or not at all. A hidden Markov model
reads a transcript line by line: its states say who speaks and whether the turn
starts here, its observations are the speaker marker, the line before and the line's
last character. The Viterbi path gives the roles, also of turns without a marker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructType

ROLES = ("system", "user", "assistant")
#: A role's lines: state 2 * i starts a turn of role i, and state 2 * i + 1 goes on with it.
STATES = 2 * len(ROLES)
#: Usual names of the roles in speaker markers.
SPEAKERS = {
    "system": "system context setting preamble".split(),
    "user": "user human question q prompt instruction input customer client me you asker student".split(),
    "assistant": "assistant ai bot chatbot answer a response output agent model support gpt teacher".split(),
}
_ROLE_OF = {name: i + 1 for i, role in enumerate(ROLES) for name in SPEAKERS[role]}
#: What a line may show, with the number of values of each: its marker (none, one of the roles' names, the first, second or a later other name), a blank line or none before it, and a question mark or none at its end.
FEATURES = (7, 2, 2)
_MARKER = re.compile(r"\s*(?:[#>*\[(<|]+\s*)?([^\W\d_][\w.'-]*(?: [\w.'-]+){0,2})\s*(?:[\])>*|]+\s*:?\**|:\**)(?:\s+|$)")


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities of the first state, of each next state, and of each feature's values in a state."""

    first: np.ndarray
    step: np.ndarray
    shows: tuple[np.ndarray, ...]


def observe(text: str) -> tuple[list[str], list[str], np.ndarray]:
    """The lines with a character, the same without their markers, and what each line shows."""
    lines, bare, shown = [], [], []
    names: dict[str, int] = {}
    blank = 1
    for line in text.split("\n"):
        if not line or line.isspace():
            blank = 1
            continue
        marker = 0
        rest = line
        if found := _MARKER.match(line):
            name = found[1].lower()
            marker = _ROLE_OF.get(name) or 4 + min(2, names.setdefault(name, len(names)))
            rest = line[found.end() :]
        lines.append(line)
        bare.append(rest)
        shown.append((marker, blank, int(line.rstrip().endswith("?"))))
        blank = 0
    return lines, bare, np.array(shown, dtype=np.int64).reshape(-1, len(FEATURES))


def fit_roles(transcripts: DataFrame, text: str = "transcript", states: str = "states") -> RoleModel:
    """Count the model from transcripts whose lines' states are known, one state for each line that isn't blank.

    Only the counts leave the executors. Rows whose states don't match their lines are
    passed over. Without any row all probabilities are equal.
    """
    sizes = (STATES, STATES * STATES, *(STATES * n for n in FEATURES))
    total = sum(sizes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(total, dtype=np.int64)
        for batch in batches:
            for transcript, known in zip(batch.column(text).to_pylist(), batch.column(states).to_pylist(), strict=True):
                shown = observe(transcript or "")[2]
                if not len(shown) or known is None or len(known) != len(shown):
                    continue
                s = np.array(known, dtype=np.int64)
                sums[s[0]] += 1
                places = [sizes[0] + s[:-1] * STATES + s[1:]]
                at = sizes[0] + sizes[1]
                for i, n in enumerate(FEATURES):
                    places.append(at + s * n + shown[:, i])
                    at += STATES * n
                sums += np.bincount(np.concatenate(places), minlength=total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total)), pa.array(sums)], ["place", "n"])

    rows = transcripts.select(text, states).mapInArrow(count, "place long, n long").groupBy("place").sum("n").toArrow()
    counts = np.full(total, 0.5)
    counts[rows["place"].to_numpy()] += rows["sum(n)"].to_numpy()
    first, step, *shows = np.split(counts, np.cumsum(sizes)[:-1])
    share = lambda c: np.log(c / c.sum(axis=-1, keepdims=True))
    return RoleModel(share(first), share(step.reshape(STATES, STATES)), tuple(share(c.reshape(STATES, -1)) for c in shows))


def viterbi(model: RoleModel, shown: np.ndarray) -> list[int]:
    """The likeliest states of the lines; of equally likely ones the smaller."""
    if not len(shown):
        return []
    fit = sum(table[:, shown[:, i]] for i, table in enumerate(model.shows)).T
    best, back = model.first + fit[0], []
    for line in fit[1:]:
        ways = best[:, None] + model.step
        back.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + line
    path = [int(best.argmax())]
    for came in reversed(back):
        path.append(int(came[path[-1]]))
    return path[::-1]


def turns_of(model: RoleModel, text: str) -> list[dict[str, str]]:
    """The turns of a transcript, markers removed; the lines of a turn stay apart."""
    lines, bare, shown = observe(text)
    turns: list[tuple[str, list[str]]] = []
    for line, rest, state in zip(lines, bare, viterbi(model, shown), strict=True):
        role = ROLES[state // 2]
        if state % 2 == 0 or not turns or turns[-1][0] != role:
            turns.append((role, [rest] if rest else []))
        else:
            turns[-1][1].append(line)
    return [{"role": role, "content": "\n".join(parts)} for role, parts in turns]


def render(turns: list[dict[str, str]]) -> str:
    """The turns in ChatML. A delimiter inside a text gets a space, so that it can't end the turn."""
    return "".join(f"<|im_start|>{t['role']}\n{t['content'].replace('<|im_', '<| im_')}<|im_end|>\n" for t in turns)


def format_transcripts(transcripts: DataFrame, model: RoleModel, text: str = "transcript") -> DataFrame:
    """Add ``turns`` (role and content of each) and ``chat``, their canonical text.

    Columns of these names are replaced, the others pass through. Null, empty and
    blank transcripts have no turns and an empty text. Repeated rows each stay.
    """
    kept = [c for c in transcripts.columns if c not in ("turns", "chat")]
    turn = StructType().add("role", StringType()).add("content", StringType())
    schema = transcripts.select(*kept).schema.add("turns", ArrayType(turn)).add("chat", StringType())
    arrow_turns = pa.list_(pa.struct([("role", pa.string()), ("content", pa.string())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                turns = [turns_of(model, t or "") for t in part.column(text).to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(turns, arrow_turns), pa.array(map(render, turns), pa.string())], schema.names)

    return transcripts.select(*kept).mapInArrow(parse, schema)
