"""Elias-Fano trie storing one shard of an n-gram model (Pibiri and Venturini, 2017).

The trie is reversed: roots are the predicted words, and each level adds one preceding context word.
A level stores pointers from each parent to its child range, along with the children's word ids. The
ids are offset by the previous range to form one monotone sequence, so a child lookup takes a single
successor search. Nodes store a quantized log probability, and roots store their exact count.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from sluicebox.llm.arrays import lengths_to_offsets, reduce_rows, run_offsets
from sluicebox.llm.elias_fano import EliasFano, PackedInts


class TrieLevel(NamedTuple):
    """The nodes of one level, ordered by parent and then by word id."""

    parents: np.ndarray
    ids: np.ndarray
    values: np.ndarray


def write_trie(
    path: str, roots: np.ndarray, counts: np.ndarray, levels: Sequence[TrieLevel]
) -> None:
    """Write a trie to an Arrow file atomically. Retries produce identical bytes."""
    parts, num_parents = [
        EliasFano.encode(roots),
        EliasFano.encode(lengths_to_offsets(counts)),
    ], len(roots)
    for parents, ids, values in levels:
        pointers = lengths_to_offsets(np.bincount(parents, minlength=num_parents))
        bases = lengths_to_offsets(reduce_rows(np.maximum, ids + 1, pointers))
        min_value = values.min(initial=0)
        num_parents = len(ids)
        parts += [
            EliasFano.encode(pointers),
            EliasFano.encode(np.append(0, bases[parents] + ids + 1)),
            PackedInts.encode(values - min_value),
            np.array([-min_value], np.uint64),
        ]
    offsets = lengths_to_offsets([len(part) for part in parts])
    batch = pa.record_batch(
        {"part": pa.LargeListArray.from_arrays(offsets, np.concatenate(parts))}
    )
    filesystem, target_path = _resolve_filesystem(path)
    temp_path = f"{target_path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, target_path)


class Trie:
    """Reader for a serialized trie. Memory-maps local files and loads remote files in full."""

    def __init__(self, path: str):
        filesystem, source_path = _resolve_filesystem(path)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(source_path)
            if is_local
            else filesystem.open_input_file(source_path)
        ) as file:
            column = pa.ipc.open_file(file).get_batch(0)["part"]
        roots, totals, *parts = (part.values.to_numpy() for part in column)
        self._roots = EliasFano(roots)
        self._totals = EliasFano(totals)
        self._levels = [
            (EliasFano(pointers), EliasFano(ids), PackedInts(values), int(bias[0]))
            for pointers, ids, values, bias in zip(*[iter(parts)] * 4)
        ]

    def find_roots(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's node and count, or -1 and 0 if missing. Fastest on sorted input."""
        runs = run_offsets(words)
        nodes, found = self._roots.successor(words[runs[:-1]])
        counts = np.zeros(len(nodes), np.int64)
        counts[found] = self._totals.take(nodes[found] + 1) - self._totals.take(
            nodes[found]
        )
        run_lengths = np.diff(runs)
        return np.repeat(np.where(found, nodes, -1), run_lengths), np.repeat(
            counts, run_lengths
        )

    def descend(
        self, roots: np.ndarray, contexts: Sequence[np.ndarray], defaults: np.ndarray
    ) -> np.ndarray:
        """Return the value of each root's longest matching context, or its default if none."""
        result = defaults.copy()
        active = np.flatnonzero(roots >= 0)
        nodes = roots[active]
        for (pointers, ids, values, bias), context in zip(self._levels, contexts):
            runs = run_offsets(nodes)
            parents = nodes[runs[:-1]]
            run_lengths = np.diff(runs)
            bases = ids.take(pointers.take(parents).view(np.int64)).view(np.int64)
            ends = pointers.take(parents + 1).view(np.int64)
            targets = np.repeat(bases, run_lengths) + context[active] + 1
            # Sort the targets for memory locality and to search for each distinct value only once.
            order = np.argsort(targets, kind="stable")
            runs = run_offsets(targets[order])
            search_results = ids.successor(targets[order[runs[:-1]]])
            positions, is_exact = (
                np.repeat(array, np.diff(runs)) for array in search_results
            )
            found = is_exact & (positions <= np.repeat(ends, run_lengths)[order])
            active = active[order[found]]
            nodes = positions[found] - 1
            result[active] = values.take(nodes).view(np.int64) - bias
        return result


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )
