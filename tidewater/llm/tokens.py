"""Token ids of whole texts, found word by word.

No token of the supported vocabularies spans white space, so a text's ids are
those of its words in order. Words repeat, so each worker process remembers the
ids of those it has met last.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewater.llm.words import SLICE_BYTES, gather_runs, text_slices

# Python workers stay alive between jobs, so what they remember adds to the memory of every later step.
REMEMBERED_WORDS = 400_000
# New words encoded in one call, and slices of text for which each word is looked up once.
WORDS_AT_ONCE = 500
SLICES_AT_ONCE = 16

# The pre-tokeniser pattern for which `_short_cut` holds, and the same for lower-case Latin text.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LATIN_WORD = re.compile("[!-~À-ÖØ-öø-įı-ſ]+")
SMALL_LETTERS = re.compile("[a-zß-öø-ÿ]+")
LATIN_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-z0-9ß-öø-ſ]+")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that the variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def part_latin_words(texts: pa.Array) -> pa.Array:
    """Latin texts in lower case, with the full stop or comma after a word set apart: the pieces stay the same."""
    other = pc.match_substring_regex(texts, "[^\\x00-\\x7FÀ-įı-ſ]|<\\|")
    parted = pc.replace_substring_regex(pc.utf8_lower(texts), r"([a-zß-öø-ſ])([.,]\s)", r"\1 \2")
    return pc.if_else(other, texts, parted)


def one_by_one(encode: Callable[[str], list[int]]) -> Callable[[list[str]], list[bytes]]:
    """For ``WordIds``, from a function that takes a single word."""
    return lambda words: [array("I", encode(word)).tobytes() for word in words]


class WordIds:
    """Ids of words; ``encode`` gives those of words that are first met, as bytes of unsigned 32-bit integers.

    ``prepare`` may rewrite texts so that they hold fewer different words but keep their ids.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], prepare: Callable[[pa.Array], pa.Array] | None = None):
        self.encode = encode
        self.prepare = prepare or (lambda texts: texts)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, lengths)``: the ids of all ``words`` one after another, and how many each has."""
        if len(self.recent) >= REMEMBERED_WORDS // 2:
            self.older, self.recent = self.recent, {}
        found = list(map(self.recent.get, words))
        rest = [word for word, ids in zip(words, found) if ids is None]
        known = list(map(self.older.get, rest))
        new = [word for word, ids in zip(rest, known) if ids is None]
        encoded = chain.from_iterable(self.encode(new[i:i + WORDS_AT_ONCE]) for i in range(0, len(new), WORDS_AT_ONCE))
        known = [next(encoded) if ids is None else ids for ids in known]
        self.recent.update(zip(rest, known))
        more = iter(known)
        found = [next(more) if ids is None else ids for ids in found]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(b"".join(found), np.uint32), lengths

    def of_each(self, parts: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(ids, starts)`` for each of several arrays of texts: text ``i`` has ``ids[starts[i]:starts[i + 1]]``.

        A word is looked up once for all of them.
        """
        coded, starts = [], []
        for texts in parts:
            lists = pc.ascii_split_whitespace(self.prepare(texts))
            coded.append(lists.flatten().dictionary_encode())
            starts.append(lists.offsets.to_numpy() - lists.offsets[0].as_py())
        coded = pa.chunked_array(coded).unify_dictionaries()
        # White space at either end of a text leaves an empty word, which has no ids.
        ids, lengths = self.of(coded.chunk(0).dictionary.to_pylist())
        first = np.cumsum(lengths) - lengths
        for chunk, word_starts in zip(coded.chunks, starts):
            codes = chunk.indices.to_numpy()
            per_word = lengths[codes]
            yield gather_runs(ids, first[codes], per_word), np.concatenate([[0], np.cumsum(per_word)])[word_starts]

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, starts)`` of ``texts``, as in ``of_each``."""
        return next(self.of_each([texts]))

    def of_slices(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``of_each`` for consecutive slices of ``texts``, so that memory follows the slice; nulls count as empty."""
        for part in text_slices(texts, SLICES_AT_ONCE * SLICE_BYTES):
            yield from self.of_each([*text_slices(part)])


@lru_cache(maxsize=4)
def bpe_words(path: str) -> WordIds:
    """Ids by a vocabulary file of the ``tokenizers`` library whose tokens don't span white space."""
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import Split

    tokenizer = Tokenizer.from_file(path)
    any_ids = one_by_one(lambda word: tokenizer.encode(word, add_special_tokens=False).ids)
    settings = json.loads(tokenizer.to_str())
    settings.pop("model")
    # A byte-level vocabulary writes printable bytes as themselves, the others from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    symbols = {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}
    vocabulary, suffix = tokenizer.get_vocab(with_added_tokens=False), getattr(tokenizer.model, "end_of_word_suffix", None)
    complete = suffix and all(chr(s) in vocabulary and chr(s) + suffix in vocabulary for s in symbols.values())
    if not complete or PATTERN not in json.dumps(settings, ensure_ascii=False).replace("\\\\", "\\"):
        return WordIds(any_ids)
    # The last id of a piece shows that it is the last, so many pieces can be encoded as one text.
    is_last = np.zeros(max(vocabulary.values()) + 1, bool)
    is_last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
    of_pieces = Tokenizer(tokenizer.model)
    of_pieces.pre_tokenizer = Split(" ", "removed")
    symbols[ord(" ")] = ord(" ")

    def word_ids(words: list[str]) -> list[bytes]:
        pieces, ends, other = [], [], []
        for n, word in enumerate(words):
            if SMALL_LETTERS.fullmatch(word):
                pieces.append(word)
            elif LATIN_WORD.fullmatch(word) and "<|" not in word:
                pieces += LATIN_PIECES.findall(word.lower())
            else:
                other.append(n)
            ends.append(len(pieces))
        text = " ".join(pieces)
        if not text.isascii():
            text = text.encode().decode("latin-1").translate(symbols)
        ids = np.array(of_pieces.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        cuts = np.append(0, 4 * np.flatnonzero(is_last[ids]) + 4)[ends].tolist()
        joined = ids.tobytes()
        found = [joined[a:b] for a, b in zip([0, *cuts], cuts)]
        for n, own in zip(other, any_ids([words[n] for n in other])):
            found[n] = own
        return found

    return WordIds(word_ids, part_latin_words)
