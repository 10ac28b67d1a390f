"""Apply the merges of a byte-level BPE vocabulary to batches of words."""

import base64
from collections.abc import Sequence
from functools import cached_property
from heapq import heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import regex

# Pre-tokenization pattern used with byte-level rank files. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_NO_TOKEN = -1


class Vocabulary:
    """Byte-level BPE vocabulary. A token's rank is both its id and its merge priority (lowest first)."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for every single byte"
            )
        self.ranks = ranks

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def spellings(self) -> list[bytes | None]:
        """Return token bytes indexed by id, with None for unused ids."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return [tokens.get(rank) for rank in range(max(tokens) + 1)]

    def encode(self, words: list[str]) -> list[list[int]]:
        """Return the token ids of each word. Pre-tokenized pieces already in the vocabulary skip merging."""
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        pieces = [[piece.encode() for piece in pretokenize(word)] for word in words]
        unique_pieces = dict.fromkeys(chain.from_iterable(pieces))
        pieces_to_merge = [piece for piece in unique_pieces if piece not in self.ranks]
        ids_by_piece = {
            piece: [self.ranks[piece]] for piece in unique_pieces if piece in self.ranks
        }
        ids_by_piece.update(zip(pieces_to_merge, self.replay(pieces_to_merge)))
        return [
            [token for piece in word for token in ids_by_piece[piece]]
            for word in pieces
        ]

    def replay(self, pieces: Sequence[bytes]) -> list[list[int]]:
        """Apply BPE merges to all ``pieces`` in one batch, lowest rank first, breaking ties left to right.

        The pieces are concatenated into one doubly linked list. An inverted index maps each merge rank to the positions
        of its adjacent token pairs. Each merge enqueues only the two pairs it creates; entries it invalidates are
        detected and skipped when popped.
        """
        byte_ids = [self.ranks[bytes([byte])] for byte in range(256)]
        merged_ranks = self._merged_ranks
        tokens, offsets = [_NO_TOKEN], [0]
        for piece in pieces:
            tokens += [byte_ids[byte] for byte in piece]
            offsets.append(len(tokens))
            tokens.append(_NO_TOKEN)
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))
        positions_by_rank: dict[int, list[int]] = {}
        rank_heap: list[int] = []

        def enqueue_pair(left: int) -> None:
            rank = merged_ranks.get((tokens[left], tokens[next_pos[left]]))
            if rank in positions_by_rank:
                heappush(positions_by_rank[rank], left)
            elif rank is not None:
                positions_by_rank[rank] = [left]
                heappush(rank_heap, rank)

        for position in range(len(tokens) - 1):
            enqueue_pair(position)
        while rank_heap:
            rank = rank_heap[0]
            left = heappop(positions_by_rank[rank])
            if not positions_by_rank[rank]:
                del positions_by_rank[heappop(rank_heap)]
            right = next_pos[left]
            if merged_ranks.get((tokens[left], tokens[right])) == rank:
                tokens[left], tokens[right] = rank, _NO_TOKEN
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[left]] = left
                enqueue_pair(prev_pos[left])
                enqueue_pair(left)
        return [
            [token for token in tokens[start:end] if token != _NO_TOKEN]
            for start, end in pairwise(offsets)
        ]

    @cached_property
    def _merged_ranks(self) -> dict[tuple[int, int], int]:
        """Map each mergeable pair of token ids to the rank of the merged token."""
        ranks = self.ranks
        return {
            (ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
