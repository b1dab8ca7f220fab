"""Byte-pair encoding of whole texts, and decoding.

A tokenizer file's own normalizer and split pattern cut a text into pieces. The
letters of a piece stand in a doubly linked list, and a queue holds every pair of
neighbours that may merge, best rank first. Merging a pair leaves older entries of
its neighbours in the queue; these are skipped when they come up. Words and pieces
repeat very often, so each Python worker keeps the ids of those it has met.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from tokenizers import Tokenizer

from digitspark.llm.flat_text import chunks
from digitspark.runtime import ship_package
from digitspark.sources.tables import read_table

KEPT = 250_000
KEPT_LETTERS = 40  # longer words and pieces are encoded each time they come
SIMPLE_WORD = re.compile("[!-~]+")  # the printable ASCII letters, which byte-level vocabularies write as they are
DECODED_ROWS = 256
PLACE_BITS = 40
LAST_PLACE = (1 << PLACE_BITS) - 1


class Kept(dict):
    """Results of ``make`` for the short strings that it was asked for."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make = make

    def __missing__(self, key: str) -> bytes:
        found = self.make(key)
        if len(key) <= KEPT_LETTERS:
            if len(self) >= KEPT:
                self.clear()
            self[key] = found
        return found


class BytePairs:
    """Encoder and decoder for a BPE tokenizer file (the text of its JSON).

    Special tokens written out in a text become their ids, as the file's library has it.
    """

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        model = parts["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("unk_token") or model.get("byte_fallback"):
            raise ValueError("only BPE vocabularies that spell every text out of their own letters are supported")
        self.ids: dict[str, int] = model["vocab"]
        self.ending: str = model.get("end_of_word_suffix") or ""
        pairs = [tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.made = [self.ids[a + b] for a, b in pairs]
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.find_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        size = self.library.get_vocab_size(with_added_tokens=True)
        self.strings = [self.library.id_to_token(k) or "" for k in range(size)]
        self.words = Kept(self._whole)
        self.pieces = Kept(lambda piece: array("i", self.merge(piece)).tobytes())
        self.lower = bool(self.library.normalizer) and self.library.normalizer.normalize_str("A") == "a"
        self.split = self._split_pattern(parts["pre_tokenizer"])

    @staticmethod
    def _split_pattern(rule: dict | None) -> regex.Pattern | None:
        """The pattern that finds the pieces, if the file's rule is one pattern and then the byte-level alphabet."""
        rules = rule.get("pretokenizers", []) if rule else []
        if [r["type"] for r in rules] != ["Split", "ByteLevel"] or rules[1]["use_regex"] or rules[1]["add_prefix_space"]:
            return None
        whole = rules[0]["invert"] and rules[0]["behavior"] == "Removed"
        return regex.compile(rules[0]["pattern"]["Regex"]) if whole and "Regex" in rules[0]["pattern"] else None

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece. Of equal ranks, the pair on the left merges first."""
        letters = [*piece[:-1], piece[-1] + self.ending]
        symbols = [self.ids[letter] for letter in letters if letter in self.ids]
        end, ranks, made = len(symbols), self.ranks, self.made
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        pairs = map(ranks.get, zip(symbols, symbols[1:]))
        # An entry is the rank of a pair followed by the place where it begins.
        queue = [rank << PLACE_BITS | at for at, rank in enumerate(pairs) if rank is not None]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            at, symbol = entry & LAST_PLACE, made[entry >> PLACE_BITS]
            gone = after[at]
            if symbols[at] < 0 or gone == end:
                continue
            rank = ranks.get((symbols[at], symbols[gone]))
            if rank is None or made[rank] != symbol:
                continue
            symbols[at], symbols[gone] = symbol, -1
            after[at] = right = after[gone]
            if right < end:
                before[right] = at
                if (rank := ranks.get((symbol, symbols[right]))) is not None:
                    heapq.heappush(queue, rank << PLACE_BITS | at)
            left = before[at]
            if left >= 0 and (rank := ranks.get((symbols[left], symbol))) is not None:
                heapq.heappush(queue, rank << PLACE_BITS | left)
        return [symbol for symbol in symbols if symbol >= 0]

    def _whole(self, text: str) -> bytes:
        """Ids of a text in the file's own steps: special tokens, normalizer, split pattern, merges."""
        if self.split and SIMPLE_WORD.fullmatch(text) and not self.find_special.search(text):
            return b"".join(map(self.pieces.__getitem__, self.split.findall(text.lower() if self.lower else text)))
        ids, at = [], 0
        for found in [*self.find_special.finditer(text), None]:
            plain = text[at : found.start() if found else len(text)]
            if plain and self.library.normalizer:
                plain = self.library.normalizer.normalize_str(plain)
            if plain:
                ids += [self.pieces[piece] for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(plain)]
            if found:
                ids.append(array("i", [self.special[found.group()]]).tobytes())
                at = found.end()
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit integers. Where words carry an ending, white space only separates them."""
        return b"".join(map(self.words.__getitem__, re.split("[ \t-\r]+", text))) if self.ending else self._whole(text)

    def decode(self, ids: list[int]) -> str:
        """Vocabulary strings put together as the file's library does: by its decoder, else with spaces between them."""
        strings = [self.strings[k] for k in ids]
        return self.library.decoder.decode(strings) if self.library.decoder else " ".join(strings)


_loaded: dict[int, BytePairs] = {}


def byte_pairs(definition: str) -> BytePairs:
    """The worker's encoder for this tokenizer file, made once."""
    key = hash(definition)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = BytePairs(definition)
    return _loaded[key]


def _definition(spark: SparkSession, tokenizer_file: str):
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def _map_column(df: DataFrame, source: str, target: str, kind, convert) -> DataFrame:
    """``df`` with ``target`` in place of ``source``; ``convert`` cuts Arrow batches into parts, each with its new column."""
    kept = [c for c in df.columns if c not in (source, target)]
    fields = [df.schema[c] for c in kept]

    def run(batches):
        for part, column in convert(batches):
            yield pa.record_batch([*(part.column(c) for c in kept), column], names=[*kept, target])

    return df.select(*kept, source).mapInArrow(run, StructType(fields).add(target, kind))


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """The rows of ``docs`` with the token ids of each whole text in place of the text.

    A null or empty text has no ids. Rows keep their other columns; one named ``into`` is replaced.
    """
    definition = _definition(docs.sparkSession, tokenizer_file)

    def convert(batches):
        tokenizer = byte_pairs(definition.value)
        for part in chunks(batches, text):
            ids = [np.frombuffer(tokenizer.encode(t or ""), np.int32) for t in part.column(text).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield part, pa.ListArray.from_arrays(ends, np.concatenate(ids))

    return _map_column(docs, text, into, ArrayType(IntegerType()), convert)


def decode(tokens: DataFrame, tokenizer_file: str, ids: str = "token_ids", into: str = "text") -> DataFrame:
    """The rows of ``tokens`` with the text that each list of ids spells in place of the list (null: empty)."""
    definition = _definition(tokens.sparkSession, tokenizer_file)

    def convert(batches):
        tokenizer = byte_pairs(definition.value)
        for batch in batches:
            for at in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(at, DECODED_ROWS)
                lists = (part.column(ids)[k].values for k in range(len(part)))
                yield part, pa.array([tokenizer.decode(v.to_numpy().tolist() if v is not None else []) for v in lists], pa.string())

    return _map_column(tokens, ids, into, StringType(), convert)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document, to compare tokenizer builds."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_file)
    written = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    digests = encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"), "token_ids")
    return decode(digests, tokenizer_file, into="decoded").select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
