"""Incremental byte-level BPE using dynamic programming over the prefixes of a text.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in isolation, yields the
same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Every byte prefix therefore has
exactly one valid last token: the suffix that forms a valid pair with the last token of the remaining prefix. A
*prefix table* stores that token for each prefix. The ids of any prefix are recovered by backtracking, appending bytes
only adds entries, and an edit only changes entries from its start until the table converges with the old one.

Bytes are represented as Latin-1 strings, one character per byte, because the Aho-Corasick automaton requires strings.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from os.path import commonprefix

import ahocorasick
import regex

PrefixTable = list[int]

# One step in merging a token's bytes: (rank of the next merge, first part, last part), taken before that merge.
_Stage = tuple[float, str, str]

_MAX_CACHED_PAIRS = 500_000


def _to_byte_string(piece: str) -> str:
    return piece.encode().decode("latin-1")


class PrefixEncoder:
    """Compute prefix tables and token ids from BPE `ranks`. Each match of `pattern` is encoded as a separate piece."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str) -> None:
        self.split = regex.compile(pattern).findall
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._longest = max(map(len, self._ranks))
        self._stages: dict[int, Sequence[_Stage]] = {}
        self._pairs: dict[int, bool] = {}
        self._endings = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._endings.add_word(token, (rank, len(token)))
        self._endings.make_automaton()

    def encode_piece(self, piece: str) -> list[int]:
        byte_string = _to_byte_string(piece)
        return self._ids(byte_string, self._extend(byte_string, [], len(byte_string)))

    def table_of(self, text: str) -> PrefixTable:
        """Build the prefix table: for each byte of `text`, the last token of its piece up to and including that byte."""
        return self.revise("", [], text)[0]

    def ids_from(self, text: str, table: PrefixTable) -> list[int]:
        pieces = self._pieces(text)
        return [
            rank
            for start, piece in pieces.items()
            for rank in self._ids(piece, table[start : start + len(piece)])
        ]

    def revise(
        self, old_text: str, old_table: PrefixTable, text: str
    ) -> tuple[PrefixTable, int]:
        """Incrementally update a prefix table after an edit. Return the new table and the number of computed entries.

        Each piece reuses entries from the old piece with the same start offset, and from the old piece that ends at
        the same distance from the end of the text.
        """
        old_pieces = self._pieces(old_text)
        pieces = self._pieces(text)
        length_delta = sum(map(len, pieces.values())) - len(old_table)
        starts_by_end = {
            start + len(piece): start for start, piece in old_pieces.items()
        }

        def get_old_piece(start: int | None) -> tuple[str, PrefixTable]:
            piece = old_pieces.get(start, "")
            return piece, old_table[start : start + len(piece)] if piece else []

        table, n_computed = [], 0
        for start, piece in pieces.items():
            end_aligned = get_old_piece(
                starts_by_end.get(start + len(piece) - length_delta)
            )
            entries, n_new = self._patched(piece, *get_old_piece(start), *end_aligned)
            table += entries
            n_computed += n_new
        return table, n_computed

    def _patched(
        self,
        piece: str,
        head: str,
        head_table: PrefixTable,
        tail: str,
        tail_table: PrefixTable,
    ) -> tuple[PrefixTable, int]:
        if piece == tail:
            return tail_table, 0
        table = head_table[: len(commonprefix([piece, head]))]
        n_reused = len(table)
        suffix_start = len(piece) - len(commonprefix([piece[::-1], tail[::-1]]))
        while len(table) < len(piece):
            self._extend(
                piece,
                table,
                min(max(len(table), suffix_start) + self._longest, len(piece)),
            )
            old_stop = len(tail) - (len(piece) - len(table))
            # Lookback is bounded by the longest token, so once this window matches, all remaining entries match too.
            if (
                table[-self._longest :]
                == tail_table[max(old_stop - self._longest, 0) : old_stop]
            ):
                return table + tail_table[old_stop:], len(table) - n_reused
        return table, len(table) - n_reused

    def _pieces(self, text: str) -> dict[int, str]:
        pieces = list(map(_to_byte_string, self.split(text)))
        return dict(zip(accumulate(map(len, pieces), initial=0), pieces))

    def _extend(self, piece: str, table: PrefixTable, stop: int) -> PrefixTable:
        """Extend `table` in place up to `stop`. Tokens ending at the same offset are tried longest first."""
        pair_cache, n_entries = self._pairs, len(table)
        for end, (rank, length) in self._endings.iter(
            piece, max(n_entries - self._longest, 0), stop
        ):
            if end == n_entries:
                prev_rank = table[end - length] if end >= length else -1
                is_valid = pair_cache.get(prev_rank << 32 | rank)
                if is_valid or (is_valid is None and self._learn_pair(prev_rank, rank)):
                    table.append(rank)
                    n_entries += 1
        return table

    def _ids(self, piece: str, table: PrefixTable) -> list[int]:
        """Backtrack to get the token ids. A piece in the vocabulary maps to its own id, even if no merges produce it."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self._tokens[ids[-1]])
        return ids[::-1]

    def _learn_pair(self, prev_rank: int, rank: int) -> bool:
        if len(self._pairs) >= _MAX_CACHED_PAIRS:
            self._pairs.clear()
        right_stages = self._stages_of(rank)
        is_valid = bool(right_stages) and (
            prev_rank < 0 or self._stay_apart(self._stages_of(prev_rank), right_stages)
        )
        self._pairs[prev_rank << 32 | rank] = is_valid
        return is_valid

    def _stay_apart(self, left: Iterable[_Stage], right: Iterable[_Stage]) -> bool:
        """Replay both tokens' merges in rank order, leftmost first, and return True if none crosses their boundary."""
        left, right = iter(left), iter(right)
        (left_rank, _, left_last), (right_rank, right_first, _) = next(left), next(
            right
        )
        while True:
            boundary_rank = self._ranks.get(left_last + right_first, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, right_first, _ = next(right)
            elif left_rank < math.inf:
                left_rank, _, left_last = next(left)
            else:
                return True

    def _stages_of(self, rank: int) -> Sequence[_Stage]:
        """Return the merge stages that build a token from its bytes, or an empty sequence if it is unreachable."""
        if rank not in self._stages:
            parts, stages = list(self._tokens[rank]), []
            while True:
                merge_ranks = [
                    self._ranks.get(left + right, math.inf)
                    for left, right in zip(parts, parts[1:])
                ]
                min_rank = min(merge_ranks, default=math.inf)
                stages.append((min_rank, parts[0], parts[-1]))
                if min_rank == math.inf:
                    break
                index = merge_ranks.index(min_rank)
                parts[index : index + 2] = [self._tokens[min_rank]]
            self._stages[rank] = stages if len(parts) == 1 else ()
        return self._stages[rank]
