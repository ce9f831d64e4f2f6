"""Token counts of whole texts, exactly as the tokenizer library gives them.

Most words of ordinary text are one token.  Which ones is settled once, ahead
of the job: every vocabulary string is encoded alone and kept if it gives one
token.  A text is then split as the tokenizer splits it before merging; pieces
found in that set count as one token each, and only the other distinct pieces
go through the merge rules.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.text_blocks import limit_batches

# How byte-level tokenizers of this family split text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Letters, digits and spaces in these ranges are classed alike by every Unicode
# version in use; a stretch with any other character is split by the library.
SETTLED = "\\u0000-\\u0557\\u2010-\\u2027\\u2030-\\u205e\\u20a0-\\u20bf\\u3041-\\u3096\\u30a1-\\u30fa\\u4e00-\\u9fa5\\uac00-\\ud7a3"
CACHE_SIZE = 500_000


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON text; it must be a byte-level BPE without a
    normalizer, the kind whose pieces can be counted one by one."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec = json.loads(text)
    split = spec.get("pre_tokenizer") or {}
    if (spec["model"].get("type") != "BPE" or spec.get("normalizer") or split.get("type") != "ByteLevel"
            or split.get("add_prefix_space") or not split.get("use_regex", True)):
        raise ValueError(f"{os.path.basename(path)} is not a plain byte-level BPE tokenizer")
    return text


def single_token_strings(tokenizer) -> frozenset[str]:
    """The vocabulary strings that encode alone as one token."""
    tokenizer.encode_special_tokens = True
    strings = [tokenizer.decode([i], skip_special_tokens=False)
               for i in range(tokenizer.get_vocab_size())]
    strings = [s for s in strings if s and "�" not in s]
    lengths = tokenizer.encode_batch(strings, add_special_tokens=False)
    tokenizer.encode_special_tokens = False
    return frozenset(s for s, e in zip(strings, lengths) if len(e.ids) == 1)


class TokenCounter:
    """Counts the tokens of texts with one tokenizer."""

    def __init__(self, spec: str, singles: frozenset[str]):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._singles = singles
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._unsettled = regex.compile(f"[^{SETTLED}]").search
        self._split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        added = json.loads(spec).get("added_tokens", [])
        named = sorted((t["content"] for t in added), key=len, reverse=True)
        self._specials = regex.compile("|".join(map(regex.escape, named)) or r"(?!)")
        # Such a token also takes characters beside it, which only the library does right.
        self._greedy = any(t.get(flag) for t in added for flag in ("lstrip", "rstrip", "single_word"))
        self._merged: dict[str, int] = {}

    def _library_count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def pieces(self, text: str) -> list[str]:
        """The parts of a text without special strings that are merged one by one."""
        if self._unsettled(text):
            return [text[start:end] for _, (start, end) in self._split(text)]
        return self._pieces(text)

    def count(self, text: str) -> int:
        special = self._specials.findall(text)
        if special and self._greedy:
            return self._library_count(text)
        total, singles, merged = len(special), self._singles, self._merged
        found = Counter()
        for stretch in self._specials.split(text) if special else [text]:
            found.update(self.pieces(stretch))
        for piece, times in found.items():
            if piece in singles:
                total += times
                continue
            tokens = merged.get(piece)
            if tokens is None:
                if len(merged) >= CACHE_SIZE:
                    merged.clear()
                tokens = merged[piece] = self._library_count(piece)
            total += times * tokens
        return total


def with_token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text",
                      output: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text.

    No begin, end or padding tokens are added and nothing is cut off; special
    strings inside a text count as the library counts them by default.  A null
    text has 0 tokens.  A column already named ``output`` is replaced.  The
    file is read where the job starts and sent to the tasks with the set of
    single-token strings; both are as large as the vocabulary, not the data.
    """
    from tokenizers import Tokenizer
    limit_batches(docs.sparkSession)
    spec = read_tokenizer(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast(
        (spec, single_token_strings(Tokenizer.from_str(spec))))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(*shared.value)
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn(output, tokens(F.col(text)))
