"""A memory-mapped minimal acyclic finite-state transducer (FST) from words to token ids (Mihov and Maurel 2001).

Words with a common prefix share their initial states. Ids are emitted as soon as the bytes read so far
determine them, so words with a common suffix also share their trailing states.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import flatten_strings, lengths_to_offsets, concat_ranges

_END_OF_WORD = 256
_NUM_LABELS = 257
_ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int64(), "output": pa.list_(pa.int32())}
)


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile the FST to an Arrow file of arcs sorted by `key = state * 257 + label`. The start state is last."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        words: list[tuple[tuple, tuple]], depth: int, num_emitted: int
    ) -> int:
        """Return the state after the words' shared `depth` labels and `num_emitted` ids, reusing equivalent states."""
        arcs = []
        for label, group in groupby(words, lambda entry: entry[0][depth]):
            group = list(group)
            output_prefix = (
                commonprefix([ids for _, ids in group])
                if len(group) > 1
                else group[0][1]
            )
            target = (
                0
                if label == _END_OF_WORD
                else build_state(group, depth + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[num_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    build_state(
        sorted(((*word, _END_OF_WORD), tuple(ids)) for word, ids in entries.items()),
        0,
        0,
    )
    arcs = [
        (state * _NUM_LABELS + label, *rest)
        for outgoing, state in states.items()
        for label, *rest in outgoing
    ]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARC_SCHEMA) as writer:
        writer.write_batch(
            pa.record_batch(
                [[arc[i] for arc in arcs] for i in range(3)], schema=_ARC_SCHEMA
            )
        )
    return sink.getvalue().to_pybytes()


@dataclass(frozen=True)
class Lexicon:
    """Zero-copy views of a compiled lexicon file. All workers on a machine share its mapped pages."""

    keys: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def open(cls, path: str) -> "Lexicon":
        """Memory-map a compiled lexicon file without copying it."""
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        columns = (
            arcs["key"],
            arcs["target"],
            arcs["output"].offsets,
            arcs["output"].values,
        )
        return cls(*(column.to_numpy() for column in columns))

    @property
    def states(self) -> int:
        return int(self.keys[-1]) // _NUM_LABELS + 1 if len(self.keys) else 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return (word index, token id) arrays for the accepted words, advancing all words one byte per step."""
        empty = np.empty(0, np.int64)
        content, lengths = flatten_strings(words)
        ends = lengths_to_offsets(lengths)[1:]
        labels = np.insert(content.astype(np.int16), ends, _END_OF_WORD)
        active = np.arange(len(words)) if len(self.keys) else empty
        positions = (ends - lengths)[active] + active
        state = np.full(len(active), self.states - 1)
        accepted = np.zeros(len(words), bool)
        emitting_words = [empty]
        emitting_arcs = [empty]
        while len(active):
            keys = state * _NUM_LABELS + labels[positions]
            arcs = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            has_arc = self.keys[arcs] == keys
            has_output = has_arc & (
                self.output_offsets[arcs + 1] > self.output_offsets[arcs]
            )
            emitting_words.append(active[has_output])
            emitting_arcs.append(arcs[has_output])
            state = self.targets[arcs]
            accepted[active[has_arc & (state == 0)]] = True
            still_active = has_arc & (state > 0)
            active = active[still_active]
            positions = positions[still_active] + 1
            state = state[still_active]

        word_indices = np.concatenate(emitting_words)
        arcs = np.concatenate(emitting_arcs)
        word_indices, arcs = (
            word_indices[accepted[word_indices]],
            arcs[accepted[word_indices]],
        )
        sizes = self.output_offsets[arcs + 1] - self.output_offsets[arcs]
        return (
            np.repeat(word_indices, sizes),
            self.outputs[concat_ranges(self.output_offsets[arcs], sizes)],
        )
