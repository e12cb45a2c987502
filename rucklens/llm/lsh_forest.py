"""Executor-side steps of the Jaccard join: MinHash, candidate generation and verification.

In each tree of the LSH forest (Bawa, Condie and Ganesan, 2005), a text has a label of eight
one-byte MinHash digits. Leaves sorted by label form an implicit trie, in which leaves that share a
prefix are contiguous.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rucklens.llm import arrays

LABEL_DIGITS = 8

_PAIR_BATCH_SIZE = 1 << 15

# Skip verification when signature agreement is this many standard deviations below the threshold.
_AGREEMENT_SLACK = 5.5


@dataclass(frozen=True)
class LshForest:
    """Finds texts whose ``shingle_words``-gram sets have a Jaccard similarity >= ``threshold``.

    A pair exactly at the threshold is found with probability ``target_recall``. Recall is higher
    for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    target_recall: float = 0.99999

    def prefix_lengths(self) -> list[int]:
        """Return prefix lengths to match, descending from the full label until recall is met."""
        lengths = []
        for length in range(LABEL_DIGITS, 0, -1):
            lengths.append(length)
            if 1 - (1 - self.threshold**length) ** self.trees >= self.target_recall:
                return lengths
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.target_recall}"
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return lowercased word shingle hashes and offsets. A too-short text is one shingle."""
        words = arrays.split_words(pc.utf8_lower(texts))
        hashes = np.zeros(len(words.starts), np.uint64)
        for lagged_hashes in arrays.lagged(
            words.hashes(), words.bounds, self.shingle_words, 0
        ):
            hashes = hashes * arrays.GOLDEN_GAMMA + lagged_hashes
        n_words = np.diff(words.bounds)
        sizes = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        shingle_indices = arrays.concat_ranges(words.bounds[1:] - sizes, sizes)
        return arrays.mix64(hashes[shingle_indices]), arrays.sizes_to_offsets(sizes)

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute each text's ``shingles`` count and MinHash ``signature`` (concatenated labels)."""
        shingles, offsets = self.shingles(texts)
        sizes = np.diff(offsets)
        values = shingles.astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        permuted = np.empty_like(values)
        seeds = np.arange(1, self.trees * LABEL_DIGITS + 1, dtype=np.uint64)
        minhashes = np.empty((len(seeds), len(starts)), np.uint64)
        for digit, multiplier in enumerate(arrays.mix64(seeds).astype(np.uint32) | 1):
            minhashes[digit] = np.minimum.reduceat(
                np.multiply(values, multiplier, permuted), starts
            )
        digits = np.zeros((len(texts), len(seeds)), np.uint8)
        digits[sizes > 0] = arrays.mix64(minhashes).T >> 56
        signatures = pa.array([row.tobytes() for row in digits], pa.binary())
        return pa.StructArray.from_arrays(
            [sizes, signatures], ["shingles", "signature"]
        )

    def propose(self, leaves: pa.RecordBatch) -> pa.RecordBatch:
        """Return the candidate ``partners`` of each leaf that belongs to a candidate pair.

        ``leaves`` must contain complete tiles, each sorted by label. A pair is listed under only
        one of its nodes, in the first tree where it matches, so the join processes it exactly once.
        """
        digits = arrays.utf8_bytes(leaves["signature"])[0].reshape(len(leaves), -1)
        labels = digits.view(">u8").astype(np.uint64)
        prefixes = labels >> 8 * (LABEL_DIGITS - self.prefix_lengths()[-1])
        tile, tree, side = (
            leaves[name].to_numpy() for name in ("tile", "tree", "side")
        )
        stddev = np.sqrt(self.threshold * (1 - self.threshold) / digits.shape[1])
        min_agreement = (self.threshold - _AGREEMENT_SLACK * stddev) * digits.shape[1]

        candidate_pairs = [np.empty((2, 0), np.int32)]
        for pairs in self._climb(tile, labels[np.arange(len(leaves)), tree]):
            pairs = pairs[:, side[pairs].sum(axis=0) == 0]
            pairs = pairs[
                :, np.equal(*prefixes[pairs]).argmax(axis=1) == tree[pairs[0]]
            ]
            pairs = pairs[:, np.equal(*digits[pairs]).sum(axis=1) >= min_agreement]
            candidate_pairs.append(pairs.astype(np.int32))
        left, right = np.concatenate(candidate_pairs, axis=1)
        partners = _lists_by_row(left, leaves["node"].to_numpy()[right], len(leaves))
        adjacency = leaves.select(["tile", "node"]).append_column("partners", partners)
        return adjacency.take(np.union1d(left, right))

    def verify(self, candidates: pa.RecordBatch) -> pa.RecordBatch:
        """Filter ``partners`` to those whose exact similarity meets the threshold.

        ``candidates`` must contain complete tiles and their text. Each linked node also gets the
        number of documents it links to within its tile, and a ``hub`` that identifies its connected
        component in that tile.
        """
        node = candidates["node"].to_numpy()
        doc_counts = candidates["copies"].to_numpy()
        left, right = _pair_row_indices(candidates)
        similarity = self._similarities(candidates["text"], left, right)
        is_match = similarity >= self.threshold
        left = left[is_match]
        right = right[is_match]
        n_rows = len(candidates)
        link_counts = np.bincount(left, doc_counts[right], n_rows) + np.bincount(
            right, doc_counts[left], n_rows
        )
        verified = {
            "node": node,
            "hub": node[_component_roots(left, right, n_rows)],
            "linked_documents": link_counts.astype(np.int64),
            "partners": _lists_by_row(left, node[right], n_rows),
            "similarities": _lists_by_row(left, similarity[is_match], n_rows),
        }
        return pa.record_batch(verified).filter(link_counts > 0)

    def _climb(self, tile: np.ndarray, label: np.ndarray) -> Iterator[np.ndarray]:
        """Traverse the trie bottom-up, yielding the new leaf pairs at each prefix length."""
        leaves = np.arange(len(label))
        next_unpaired = leaves + 1
        for length in self.prefix_lengths():
            prefix = label >> 8 * (LABEL_DIGITS - length)
            subtree = arrays.sizes_to_offsets(
                (prefix[1:] != prefix[:-1]) | (tile[1:] != tile[:-1])
            )
            n_new_pairs = np.searchsorted(subtree, subtree, "right") - next_unpaired
            for row_slice in arrays.batch_slices(n_new_pairs, _PAIR_BATCH_SIZE):
                neighbors = arrays.concat_ranges(
                    next_unpaired[row_slice], n_new_pairs[row_slice]
                )
                yield np.stack(
                    [np.repeat(leaves[row_slice], n_new_pairs[row_slice]), neighbors]
                )
            next_unpaired = next_unpaired + n_new_pairs

    def _similarities(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute the exact Jaccard similarity of text pairs. ``left`` must be sorted ascending."""
        shingles, offsets = self.shingles(texts)
        vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
        composite_keys = np.sort(
            np.repeat(np.arange(len(texts)), np.diff(offsets)) * len(vocabulary)
            + shingle_ids
        )
        text_ids, shingle_ids = np.divmod(
            composite_keys[np.diff(composite_keys, prepend=-1) > 0], len(vocabulary)
        )
        sizes = np.bincount(text_ids, minlength=len(texts))
        offsets = arrays.sizes_to_offsets(sizes)

        intersection_sizes = np.empty(len(left), np.int64)
        in_left = np.zeros(len(vocabulary), bool)
        for row, start, count in zip(
            *np.unique(left, return_index=True, return_counts=True)
        ):
            left_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
            neighbors = right[start : start + count]
            in_left[left_shingles] = True
            matches = in_left[
                shingle_ids[arrays.concat_ranges(offsets[neighbors], sizes[neighbors])]
            ]
            intersection_sizes[start : start + count] = arrays.segment_sums(
                matches, arrays.sizes_to_offsets(sizes[neighbors])
            )
            in_left[left_shingles] = False
        return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)


def _lists_by_row(row_indices: np.ndarray, values: np.ndarray, n_rows: int) -> pa.Array:
    offsets = arrays.sizes_to_offsets(np.bincount(row_indices, minlength=n_rows))
    return arrays.to_list_array(values[np.argsort(row_indices, kind="stable")], offsets)


def _pair_row_indices(candidates: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's left and right row indices. Rows must be sorted by tile and node."""
    left = pc.list_parent_indices(candidates["partners"]).to_numpy()
    nodes, node_rank = np.unique(candidates["node"].to_numpy(), return_inverse=True)
    tile_offset = np.unique(candidates["tile"].to_numpy(), return_inverse=True)[
        1
    ] * len(nodes)
    lookup_keys = tile_offset[left] + np.searchsorted(
        nodes, candidates["partners"].flatten().to_numpy()
    )
    return left, np.searchsorted(tile_offset + node_rank, lookup_keys)


def _component_roots(left: np.ndarray, right: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the minimum row index in each row's connected component."""
    roots = np.arange(n_rows)
    while np.any((left_roots := roots[left]) != (right_roots := roots[right])):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while np.any(roots[roots] != roots):
            roots = roots[roots]
    return roots
