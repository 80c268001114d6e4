"""Vectorized byte-pair encoding (BPE) that applies merges to all pre-tokens in a batch at once."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from holdfast.llm.batches import to_binary_array, to_ragged_bytes
from holdfast.llm.frames import require
from holdfast.llm.ragged import Ragged, lengths_to_offsets, run_start_mask
from holdfast.llm.words import is_whitespace

# Split patterns for the two supported tokenizer families: end-of-word suffix and leading space.
_WORD_END_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LEADING_SPACE_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A run of Latin-1 letters is already NFC-normalized and forms a single pre-token in both families.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

_NO_MERGE = np.iinfo(np.int32).max
_CACHE_BYTES = 16 << 20


def _byte_characters() -> list[str]:
    """Return the characters that represent the 256 byte values in byte-level vocabularies."""
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte)) if byte in remapped else chr(byte)
        for byte in range(256)
    ]


class MergeTable:
    """The BPE merge rules of a vocabulary, ordered by rank."""

    def __init__(self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]):
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            dtype=np.int64,
        )
        self._results = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )

    def _ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        pairs = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="clip"
        )
        ranks = self._pairs.get_indexer(pairs)
        return np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32)

    def apply(self, sequences: Ragged) -> Ragged:
        """Apply merges until no mergeable pair remains. Every sequence must be non-empty.

        Each iteration merges all occurrences of the lowest-ranked pair within each sequence.
        Finished sequences are removed from the working arrays.
        """
        symbols = sequences.values.copy()
        lengths = sequences.lengths
        rows = np.arange(len(lengths))
        ranks = self._ranks(symbols, np.arange(len(symbols)))
        finished = [(rows[:0], lengths[:0], symbols[:0])]
        while len(rows):
            bounds = lengths_to_offsets(lengths)
            ranks[bounds[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            done = min_ranks == _NO_MERGE
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _NO_MERGE
            if done.any():
                finished.append((rows[done], lengths[done], symbols[~keep_mask]))

            matches = np.flatnonzero(keep_mask & (ranks == target_ranks))
            # Pairs overlap in a run such as "aaa", so only merge every other one.
            run_starts = np.maximum.accumulate(
                np.where(run_start_mask(matches - np.arange(len(matches))), matches, 0)
            )
            matches = matches[(matches - run_starts) % 2 == 0]
            symbols[matches], ranks[matches], keep_mask[matches + 1] = (
                self._results[ranks[matches]],
                -1,
                False,
            )

            lengths = np.add.reduceat(keep_mask, bounds[:-1], dtype=np.int64)[~done]
            rows = rows[~done]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            merged = np.flatnonzero(ranks < 0)
            stale = np.concatenate([merged - 1, merged])
            ranks[stale] = self._ranks(symbols, stale)
        rows, lengths, symbols = map(np.concatenate, zip(*finished, strict=True))
        return Ragged(symbols, lengths_to_offsets(lengths)).take(np.argsort(rows))


class PreTokenizer:
    """Splits texts into pre-tokens according to a `tokenizers` config. Merges never cross pre-token boundaries."""

    def __init__(self, config: Mapping, special_tokens: Sequence[str]):
        steps = (config["pre_tokenizer"] or {}).get(
            "pretokenizers", [config["pre_tokenizer"] or {}]
        )
        patterns = [step.get("pattern", {}).get("Regex") for step in steps[:-1]]
        patterns += [_LEADING_SPACE_SPLIT] * steps[-1].get("use_regex", True)
        normalizers = [config["normalizer"]] if config["normalizer"] else []
        normalizers = [
            inner
            for outer in normalizers
            for inner in outer.get("normalizers", [outer])
        ]
        self._drops_space = patterns == [_WORD_END_SPLIT]
        allowed_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
        allowed_normalizers += [
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        ] * self._drops_space
        require(
            steps[-1].get("type") == "ByteLevel"
            and not steps[-1]["add_prefix_space"]
            and patterns in ([_WORD_END_SPLIT], [_LEADING_SPACE_SPLIT])
            and all(step in allowed_normalizers for step in normalizers)
            and all(re.fullmatch(r"<\|\w+\|>", token) for token in special_tokens),
            "the tokenizer must be byte-level, with a standard split pattern and special tokens like <|name|>",
        )
        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._lowers = {"type": "Lowercase"} in normalizers
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

    def chunks(self, texts: Ragged) -> tuple[pa.Array, np.ndarray]:
        """Return word-sized chunks, split only at pre-token boundaries, and the bounds of each text's chunks."""
        data = texts.values
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_punctuation = ((data >= ord("!")) & (data < ord("0"))) | (
            (data > ord("9")) & (data < ord("A"))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & is_punctuation[1:]
        is_boundary[texts.bounds] = True
        if not self._drops_space:
            is_boundary[:-2] |= (
                (data[:-1] == 0x20) & (data[1:] > 0x20) & (data[1:] < 0x7F)
            )
            chunk_bounds = np.flatnonzero(is_boundary)
            return to_binary_array(Ragged(data, chunk_bounds)), np.searchsorted(
                chunk_bounds, texts.bounds
            )
        keep_mask = np.append(~is_whitespace(data), True)
        is_boundary[1:] |= ~keep_mask[:-1]
        chunks = Ragged(data[keep_mask[:-1]], np.flatnonzero(is_boundary[keep_mask]))
        return to_binary_array(chunks), np.searchsorted(
            np.flatnonzero(is_boundary & keep_mask), texts.bounds
        )

    def _split_by_library(self, chunk: str) -> list[str]:
        pre_tokens = []
        for index, part in enumerate(self._specials.split(chunk)):
            if index % 2:
                pre_tokens.append(part)
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pre_tokens += [
                    normalized[start:end]
                    for _, (start, end) in self._splitter.pre_tokenize_str(normalized)
                ]
        return pre_tokens

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Return the normalized pre-tokens of each chunk. Special tokens are never split."""
        chunks = chunks.cast(pa.string())
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        words = pc.utf8_lower(chunks) if self._lowers else chunks
        plain_tokens = pa.ListArray.from_arrays(
            np.arange(len(chunks) + 1, dtype=np.int32), words
        )
        fallback_tokens = pa.array(
            map(self._split_by_library, chunks.filter(~is_plain).to_pylist()),
            plain_tokens.type,
        )
        indices = np.where(
            is_plain, np.arange(len(chunks)), len(chunks) + np.cumsum(~is_plain) - 1
        )
        return pa.concat_arrays([plain_tokens, fallback_tokens]).take(indices)


class BytePairEncoder:
    """Produces the same token ids as `tokenizers` for a byte-level BPE file, without adding special tokens.

    Each task caches the token ids of previously encoded chunks, up to a fixed size.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        require(
            model["type"] == "BPE"
            and not any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            and not any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
            f"{path} is not a plain BPE tokenizer",
        )
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        special_ids = {token["content"]: token["id"] for token in added_tokens}
        self.vocabulary_size = max([*vocabulary.values(), *special_ids.values()]) + 1
        self.special_ids = special_ids
        self._inner_ids = np.array(
            [vocabulary[byte] for byte in _byte_characters()], np.int32
        )
        self._final_ids = np.array(
            [vocabulary[byte + word_suffix] for byte in _byte_characters()], np.int32
        )
        self._merges = MergeTable(
            vocabulary,
            [m.split(" ") if isinstance(m, str) else m for m in model["merges"]],
        )
        self._pre_tokenizer = PreTokenizer(config, list(special_ids))
        self._forget()

    def _forget(self) -> None:
        self._seen = pa.array([], pa.binary())
        self._seen_ids = Ragged(np.zeros(0, np.int32), np.zeros(1, np.int64))

    def _symbols(self, pre_tokens: pa.Array) -> Ragged:
        data, bounds = to_ragged_bytes(pre_tokens)
        symbols = self._inner_ids[data]
        lengths = np.diff(bounds)
        ends = bounds[1:] - 1
        symbols[ends] = self._final_ids[data[ends]]
        for special_token, special_id in self.special_ids.items():
            if (row := pre_tokens.index(special_token).as_py()) >= 0:
                symbols[bounds[row]], lengths[row] = special_id, 1
        return Ragged(symbols, bounds).slices(bounds[:-1], lengths)

    def _learn(self, chunks: pa.Array) -> None:
        pre_tokens = self._pre_tokenizer.split(chunks)
        distinct = pre_tokens.flatten().dictionary_encode()
        ids = self._merges.apply(self._symbols(distinct.dictionary)).take(
            distinct.indices.to_numpy()
        )
        self._seen = pa.concat_arrays([self._seen, chunks])
        self._seen_ids = self._seen_ids.followed_by(
            ids.joined(pre_tokens.offsets.to_numpy())
        )

    def _look_up(self, texts: pa.Array) -> Ragged:
        """Return the cache indices of each text's chunks, encoding and caching any misses."""
        if self._seen.nbytes + self._seen_ids.values.nbytes > _CACHE_BYTES:
            self._forget()
        chunks, bounds = self._pre_tokenizer.chunks(to_ragged_bytes(texts))
        distinct = chunks.dictionary_encode()
        dictionary_indices = (
            pc.index_in(self._seen, distinct.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct.dictionary), -1)
        cache_indices[dictionary_indices[dictionary_indices >= 0]] = np.flatnonzero(
            dictionary_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._seen) + np.arange(len(misses))
        self._learn(distinct.dictionary.take(misses))
        return Ragged(cache_indices[distinct.indices.to_numpy()], bounds)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, treating nulls as empty."""
        cache_indices, bounds = self._look_up(texts)
        return np.diff(
            lengths_to_offsets(self._seen_ids.lengths[cache_indices])[bounds]
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """Return the token ids of each text, appending `end_id` if given. Nulls are treated as empty."""
        cache_indices, bounds = self._look_up(texts)
        ids = self._seen_ids.take(cache_indices).joined(bounds)
        if end_id is None:
            return ids
        return Ragged(
            np.insert(ids.values, ids.bounds[1:], end_id),
            lengths_to_offsets(ids.lengths + 1),
        )
