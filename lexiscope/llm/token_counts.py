"""Counting the tokens of a byte-pair vocabulary without making any.

A text starts as one symbol per character. A heap holds the adjacent pairs that form a vocabulary piece,
the best rank first; merging the top pair relinks its neighbours and adds their new pairs. The count is
the number of initial symbols less the number of merges. Pieces never run from one word into the next, so
each distinct word is merged once and its count remembered.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiscope.llm.corpus import table

VOCABULARY = "piece_bpe_32k.model"
#: The longest text, in tokens, that fits a training sequence.
LIMIT = 4_096
#: Word counts remembered by one Python worker before it starts anew.
REMEMBERED = 1_000_000
SPACE = "▁"  # stands for a blank in the vocabulary


class TokenCounter:
    """Counts tokens as the SentencePiece byte-pair model in a file gives them."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.normalize: Callable[[str], str] = model.normalize
        self.ranks = {model.id_to_piece(i): -model.get_score(i) for i in range(model.vocab_size())
                      if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ranks):
            raise ValueError(f"{model_file} has pieces that run across words")
        # no piece joins these characters to others, so words also end at them
        alone = "".join(c for c in "\n\r\t" if not any(c in p and len(p) > 1 for p in self.ranks))
        self.split = re.compile(f"[{alone}]|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" if alone else f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.known: dict[str, int] = {}

    def merged(self, word: str) -> int:
        """Tokens of one word, by merging its best adjacent pair again and again."""
        ranks, symbols, n = self.ranks, list(word), len(word)
        if n > 1 and word in ranks and n == 2:
            return 1
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := word[i:i + 2]) in ranks]
        heapq.heapify(heap)
        count = sum(1 if c in ranks else len(c.encode("utf-8", "surrogatepass")) for c in symbols)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if symbols[i] is None or j >= n or symbols[i] + symbols[j] != pair:
                continue  # a neighbour has merged since
            count -= 1
            symbols[i], symbols[j] = pair, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (new := pair + symbols[k]) in ranks:
                    heapq.heappush(heap, (ranks[new], i, new))
            if (h := before[i]) >= 0 and (new := symbols[h] + pair) in ranks:
                heapq.heappush(heap, (ranks[new], h, new))
        return count

    def __missing__(self, word: str) -> int:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        count = self.known[word] = self.merged(word)
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        known, total = self.known.get, 0
        for word in self.split(self.normalize(text)):
            total += known(word) or self.__missing__(word)
        return total


def count_tokens(docs: DataFrame, model_file: str, limit: int = LIMIT) -> DataFrame:
    """One row per row of docs(doc_id, text, ...): doc_id, n_bytes, n_tokens, over_limit. Null texts count as empty."""

    def counted(batches):
        counter = TokenCounter(model_file)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": [counter.count(t) for t in batch["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.coalesce("text", F.lit("")).alias("text"))
    return sized.mapInPandas(counted, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def count_tokens_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's bytes and tokens; tokenizer_dir defaults to the environment's TOKENIZER_DIR."""
    return count_tokens(table(spark, data_dir, "documents"), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
