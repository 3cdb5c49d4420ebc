"""A byte-level BPE tokenizer for blocks of texts, loaded from a Hugging Face ``tokenizers`` file.

The library is used only for normalization and pre-tokenization, so that its Unicode tables apply.
Merges are done by :mod:`cartpulse.llm.merge_trees`, and the token ids match the library's output.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cartpulse.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    flatten_bytes,
    get_lengths,
    split_words,
    segment_sums,
)
from cartpulse.llm.merge_trees import MergeRules

DEFAULT_FILE = "word_bpe_49k.json"

# Entry and key size limits for each task's word-to-ids cache, which uses about 20 MB.
REMEMBERED_WORDS = 500_000
MAX_CACHE_KEY_BYTES = 64

# Byte-level vocabularies map printable bytes to themselves, and the rest to U+0100 and above.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(_UNPRINTABLE, 0x100)
)
_BYTE_TO_CODEPOINT = np.array(sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get))
# In pre-tokens, each added token is represented by a single extra code point.
_FIRST_ADDED_CODEPOINT = max(_CODEPOINT_TO_BYTE) + 1

# A plain word is a stem of lowercase Latin letters with optional trailing punctuation.
_STEM_LETTERS = "".join(char for char in map(chr, range(0x180)) if char.islower())
_PUNCTUATION = '!"#$%&)*,.:;?'
_PLAIN_WORD_PATTERN = f"^[{_STEM_LETTERS}]+[{_PUNCTUATION}]*$"


class BpeTokenizer:
    """Encodes without adding special tokens, truncating or padding; decoding keeps special tokens.

    ``path`` defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``. The file is read at
    construction, and tasks receive a copy of the lookup tables.
    """

    def __init__(self, path: str | None = None) -> None:
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(file.read_text(encoding="utf-8"))
        _check_supported(config)
        hf_tokenizer = Tokenizer.from_file(str(file))
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer

        model = config["model"]
        vocab = config["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._rules = MergeRules([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added_letter = {
            text: chr(code)
            for code, text in enumerate(added_tokens, _FIRST_ADDED_CODEPOINT)
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids, self._final_ids = (
            np.array(
                [
                    *(
                        vocab.get(chr(c) + end, -1)
                        for c in range(_FIRST_ADDED_CODEPOINT)
                    ),
                    *added_tokens.values(),
                ]
            )
            for end in ("", suffix)
        )

        id_to_token = {
            token_id: token for token, token_id in (vocab | added_tokens).items()
        }
        self.vocabulary_size = max(id_to_token) + 1
        to_bytes, self._separator = (
            (_token_to_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        self._tokens = pa.array(
            [to_bytes(id_to_token.get(i, "")) for i in range(self.vocabulary_size)]
        )
        #: For each id, whether the vocabulary marks it as the end of a pre-token.
        self.is_final = pc.ends_with(self._tokens, suffix).to_numpy(
            zero_copy_only=False
        )

        stem = "".join(map(chr, _BYTE_TO_CODEPOINT[list(_STEM_LETTERS.encode())]))
        #: Whether whitespace only separates words, and plain words split into stem and punctuation.
        self.is_word_based = (
            self._pieces(f"{_STEM_LETTERS}{_PUNCTUATION} \t\n" * 2)
            == [stem, _PUNCTUATION] * 2
        )
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-null text."""
        if self.is_word_based:
            return self.encode_split(split_words(texts))
        return self._encode_any(texts.to_pylist())

    def encode_split(self, words: TokenizedTexts) -> pa.ListArray:
        """Return the token ids of pre-split texts, encoding each word independently."""
        ids = self.encode_words(words.distinct).take(words.places)
        return to_list_array(
            ids.flatten(), segment_sums(get_lengths(ids), words.counts)
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of the given distinct words, caching them until the cache is full."""
        words = words.cast(pa.string())
        indices = pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(indices < 0)
        # Fast path: most words are plain and can bypass the tokenizers library.
        is_plain = pc.match_substring_regex(
            words.take(cache_misses), _PLAIN_WORD_PATTERN
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & self.is_word_based
        plain_words = words.take(cache_misses[is_plain])
        other_words = words.take(cache_misses[~is_plain])
        plain_ids = self._encode_plain(plain_words)

        cache_size = len(self._known_words)
        ids = pa.concat_arrays(
            [self._known_ids, plain_ids, self._encode_any(other_words.to_pylist())]
        )
        indices[np.append(cache_misses[is_plain], cache_misses[~is_plain])] = np.arange(
            cache_size, len(ids)
        )
        if cache_size < REMEMBERED_WORDS:
            all_words = pa.concat_arrays([self._known_words, plain_words, other_words])
            cacheable_idx = np.flatnonzero(
                get_lengths(all_words) <= MAX_CACHE_KEY_BYTES
            )[:REMEMBERED_WORDS]
            self._known_words, self._known_ids = all_words.take(
                cacheable_idx
            ), ids.take(cacheable_idx)
        return ids.take(indices)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, skipping null and unknown ids.

        If the tokenizer file has no decoder, the token strings are joined with spaces.
        """
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = (ids >= 0) & (ids < self.vocabulary_size)
        tokens = to_list_array(
            self._tokens.take(ids[is_known]),
            segment_sums(is_known, get_lengths(id_lists)),
        )
        return pc.binary_join(tokens, self._separator)

    def _pieces(self, text: str) -> list[str]:
        """Split text into pre-tokens in the vocabulary's alphabet. Merges apply within each one."""
        pre_tokens = []
        for part in self._added.split(text):
            if part in self._added_letter:
                pre_tokens.append(self._added_letter[part])
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pre_tokens += [
                    pre_token
                    for pre_token, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return pre_tokens

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        stem_lengths = get_lengths(pc.ascii_rtrim(words, _PUNCTUATION))
        sizes = np.stack([stem_lengths, get_lengths(words) - stem_lengths], axis=1)
        ids, counts = self._merge(
            _BYTE_TO_CODEPOINT[flatten_bytes(words)[0]], sizes[sizes > 0]
        )
        return to_list_array(ids, segment_sums(counts, 1 + (sizes[:, 1] > 0)))

    def _encode_any(self, texts: Sequence[str]) -> pa.ListArray:
        pre_tokens = pa.array(map(self._pieces, texts), pa.list_(pa.string()))
        encoded = pre_tokens.flatten().dictionary_encode()
        concatenated = flatten_bytes(encoded.dictionary)[0].tobytes().decode()
        codepoints = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
        merged = self._merge(codepoints, pc.utf8_length(encoded.dictionary).to_numpy())
        ids = to_list_array(*merged).take(encoded.indices)
        return to_list_array(
            ids.flatten(), segment_sums(get_lengths(ids), get_lengths(pre_tokens))
        )

    def _merge(
        self, codepoints: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        symbols = self._inner_ids[codepoints]
        last_idx = np.cumsum(counts) - 1
        symbols[last_idx] = self._final_ids[codepoints[last_idx]]
        if (symbols < 0).any():
            raise ValueError("the vocabulary lacks a byte that the text has")
        return self._rules.apply(symbols, counts)


def _token_to_bytes(token: str) -> bytes:
    if all(ord(char) in _CODEPOINT_TO_BYTE for char in token):
        return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
    return token.encode()


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        (model["type"], decoder["type"]) != ("BPE", "ByteLevel")
        or '"ByteLevel"' not in json.dumps(config["pre_tokenizer"])
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
