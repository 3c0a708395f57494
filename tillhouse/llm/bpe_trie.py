"""Batch byte-pair encoding (BPE) using a depth-first traversal of a word trie.

Removing the last token from a BPE encoding gives the encoding of the remaining prefix (Berglund
and van der Merwe, 2023). Storing the last token of each prefix is therefore enough to reconstruct
every encoding along a path, and each node's last token can be derived from those of its ancestors.
Common prefixes are encoded only once.
"""

from collections.abc import Iterable
from functools import lru_cache, partial

# Each node maps the next symbol to a child node, or directly to the word if the branch contains
# only one. The key "" holds the word that ends at the node.
Trie = dict[str, "Trie | str"]

# Maps a pair of token IDs to the ID of the merged token.
Merges = dict[tuple[int, int], int]

_NONE = -1
_PAIR_CACHE_SIZE = 1 << 16


def build_trie(words: Iterable[str]) -> Trie:
    """Build a trie from `words`, which must be distinct and non-empty."""
    root: Trie = {}
    for word in words:
        node, depth = root, 0
        while (child := node.get(symbol := word[depth : depth + 1])) is not None:
            depth += 1
            if isinstance(child, str):
                child = node[symbol] = {child[depth : depth + 1]: child}
            node = child
        node[symbol] = word
    return root


class MergeTable:
    """BPE merge rules. Each merged token must be produced only once, after both of its parts."""

    def __init__(
        self, vocab: dict[str, int], merges: Iterable[tuple[str, str]], word_suffix: str
    ):
        size = max(vocab.values()) + 1
        self._vocab, self._word_end = vocab, word_suffix
        self._merged: Merges = {}
        self._rank = [_NONE] * size
        self._right_part = [_NONE] * size
        self._length = [1] * size
        seen_tokens: set[int] = set()
        for rank, (first, second) in enumerate(merges):
            left = vocab[first]
            right = vocab[second]
            token = vocab[first + second]
            if token in seen_tokens:
                raise ValueError(
                    f"The token {first + second!r} is made twice, or after its use"
                )
            seen_tokens.update((left, right, token))
            self._merged[left, right] = token
            self._rank[token], self._right_part[token] = rank, right
            self._length[token] = self._length[left] + self._length[right]
        find_merge = partial(
            _find_boundary_merge, self._merged, self._rank, self._right_part
        )
        self._grown = lru_cache(_PAIR_CACHE_SIZE)(find_merge)

    def encode(self, trie: Trie) -> dict[str, list[int]]:
        """Return a mapping from each word in the trie to its token IDs."""
        vocab = self._vocab
        get_last_token = self._last_token
        encodings: dict[str, list[int]] = {}
        # path[n] is the last token of the length-n prefix on the path to the current node.
        path = [_NONE]
        stack = [(0, "", trie)]
        while stack:
            depth, symbol, node = stack.pop()
            if depth:
                path[depth:] = [get_last_token(path, depth - 1, vocab[symbol])]
            for symbol, child in node.items():
                if isinstance(child, str):
                    encodings[child] = self._finish(path, depth, child)
                else:
                    stack.append((depth + 1, symbol, child))
        return encodings

    def _finish(self, path: list[int], depth: int, word: str) -> list[int]:
        """Encode the rest of `word` after `depth` shared symbols, then backtrack for its tokens."""
        vocab = self._vocab
        get_last_token = self._last_token
        token_lengths = self._length
        del path[depth + 1 :]
        end = len(word)
        for index in range(depth, end - 1):
            path.append(get_last_token(path, index, vocab[word[index]]))
        token = get_last_token(path, end - 1, vocab[word[-1] + self._word_end])
        tokens = [token]
        while end := end - token_lengths[token]:
            tokens.append(token := path[end])
        return tokens[::-1]

    def _last_token(self, path: list[int], prefix_length: int, token: int) -> int:
        """Return the last token after appending symbol `token` to a prefix of the given length."""
        end = prefix_length + 1
        while (
            prefix_length
            and (merged := self._grown(path[prefix_length], token)) != _NONE
        ):
            token = merged
            prefix_length = end - self._length[merged]
        return token


def _find_boundary_merge(
    merges: Merges, rank: list[int], right_part: list[int], last: int, token: int
) -> int:
    """Return the first token formed by merging across the `last`/`token` boundary, or `_NONE`.

    As merges are applied, the preceding text ends in each nested right part of `last` in turn,
    from smallest to largest. `token` can merge with one of these parts only if that merge has a
    lower rank than the merge that replaces the part.
    """
    first_merge, rank_limit = _NONE, len(rank)
    while last != _NONE:
        merged = merges.get((last, token))
        if merged is not None and rank[merged] < rank_limit:
            first_merge = merged
        rank_limit, last = rank[last], right_part[last]
    return first_merge
