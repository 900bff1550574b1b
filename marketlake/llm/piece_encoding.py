"""SentencePiece encoding and decoding as joins.

A word can only be made of pieces that occur in it. So every distinct word is exploded
into its substrings up to the longest piece, a join with the piece table leaves the
edges of the word's lattice, and the edges are grouped by word again. A fold over them
with Spark's higher-order functions merges the word's letters in the order of the
edges' scores, as the library does, until its pieces are left.

Texts and the encoded words that they need meet in blocks of documents, so that no
task holds the dictionary of the whole corpus. A bounded number of frequent words, which
nearly every block needs, goes to all tasks instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.piece_model import SPACE, PieceModel, read_model
from marketlake.llm.text_batches import pack_by, slices, unpacked
from marketlake.sources.tables import scratch_path

#: Frequent words that all tasks know, at most, how long they are, and about how many texts they are looked for in.
_COMMON_WORDS, _LONGEST_COMMON_WORD, _TEXTS_FOR_COMMON_WORDS = 100_000, 40, 20_000
#: Words that a task gathers before it lists them.
_WORDS_HELD = 500_000
#: Distinct words that one task turns into edges, on average at most.
_WORDS_IN_TASK = 16_000
#: Further whole words whose ids are kept for the next text.
_KNOWN_WORDS = 200_000
#: Stands for the missing id of a letter that is no piece, in 24 bits.
_NO_PIECE = (1 << 24) - 1


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Piece ids of distinct, non-empty words with ``▁`` for spaces: ``word, pieces``.

    The time for one word grows with the square of its length.
    """
    ranks = {score: rank for rank, score in enumerate(sorted(set(model.scores.values()), reverse=True))}
    # As many rows as the model has pieces.
    pieces = F.broadcast(words.sparkSession.createDataFrame(
        [(piece, i, ranks[model.scores[piece]]) for piece, i in model.ids.items()], "piece string, id int, rank long"))
    longest = max(map(len, model.ids))
    # Words grow manyfold as edges, which grouping holds in memory. So a task gets a bounded number of words.
    tasks = max(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(words.count() / _WORDS_IN_TASK))
    edges = (
        # Sorted words leave the edges in the order that grouping sorts them in.
        words.select("word").repartition(tasks, "word").sortWithinPartitions("word")
        .select("word", F.explode(F.expr("sequence(0, length(word) - 1)")).alias("start"))
        .select("word", "start", F.explode(F.expr(f"sequence(start + 1, least(length(word), start + {longest}))")).alias("stop"))
        .withColumn("piece", F.expr("substring(word, start + 1, stop - start)"))
        .join(pieces, "piece", "left").where("id is not null or stop = start + 1")
    )

    def lattice(which: str, edge: str) -> DataFrame:
        return edges.where(which).groupBy("word").agg(F.sort_array(F.collect_list(F.expr(edge))).alias("edges"))

    # The best score merges first, of equal ones the leftmost. A merge removes the one place between pieces that is inside its edge.
    # Edges of short words are packed in one number: rank, stop, length and id. Places are bits of a number, too.
    if max(model.ids.values()) >= _NO_PIECE or len(ranks) >= 1 << 27:
        raise ValueError("the model has too many pieces")
    size, start = "cast(shiftright(e, 24) & 63 as int)", "cast((shiftright(e, 30) & 63) - (shiftright(e, 24) & 63) as int)"
    inside = f"shiftright(cuts, {start}) & (shiftleft(2L, {size}) - 1)"
    short = lattice("length(word) < 63", f"""
        shiftleft(coalesce(rank, 0L), 36) | shiftleft(cast(stop as long), 30) | shiftleft(cast(stop - start as long), 24)
        | coalesce(id, {_NO_PIECE})""").select("word", F.expr(f"""
        aggregate(filter(edges, e -> (shiftright(e, 24) & 63) > 1), shiftleft(1L, length(word) + 1) - 1, (cuts, e) ->
          if(bit_count({inside}) = 3 and ({inside} & (shiftleft(1L, {size}) + 1)) = shiftleft(1L, {size}) + 1,
            cuts & ~shiftleft(shiftleft(1L, {size}) - 2, {start}), cuts),
          cuts -> transform(filter(edges, e -> ({inside}) = shiftleft(1L, {size}) + 1), e -> struct(
            {start} as start, nullif(cast(e & {_NO_PIECE} as int), {_NO_PIECE}) as id)))""").alias("kept"))
    # In long words they are an array.
    place = "array_position(cuts, e.start)"
    long = lattice("length(word) >= 63", "struct(rank, stop, -start as back, start, id)").withColumn("cuts", F.expr(f"""
        aggregate(filter(edges, e -> e.stop > e.start + 1), sequence(0, length(word)), (cuts, e) ->
          if({place} > 0 and array_position(cuts, e.stop) = {place} + 2, array_remove(cuts, cuts[cast({place} as int)]), cuts))""")
    ).select("word", F.expr(f"""transform(filter(edges, e -> {place} > 0 and array_position(cuts, e.stop) = {place} + 1),
        e -> struct(e.start, e.id))""").alias("kept"))
    in_bytes = F.expr(f"""
        flatten(transform(kept, e -> if(e.id is not null, array(e.id),
          transform(sequence(1, octet_length(substring(word, e.start + 1, 1))), k -> {model.first_byte} + cast(
            conv(substring(hex(encode(substring(word, e.start + 1, 1), 'UTF-8')), 2 * k - 1, 2), 16, 10) as int)))))""")
    unknown = F.exists("kept", lambda e: e["id"].isNull())
    return short.union(long).withColumn("kept", F.sort_array("kept")).select(
        "word", F.when(unknown, in_bytes).otherwise(F.col("kept.id")).alias("pieces"))


def _is_plain(text: str) -> bool:
    """Whether single spaces part the text's words, so that each can be cut on its own."""
    return not ("  " in text or SPACE in text or text[0] == " " or text[-1] == " ")


@dataclass
class CommonWords:
    """Ids, as bytes, of frequent words and of the units that they are cut into."""

    words: dict[str, bytes]
    units: dict[str, bytes]


def common_words(texts: DataFrame, model: PieceModel) -> CommonWords:
    """The most frequent words of some texts, encoded.

    Nearly every block needs these words, so they go to all tasks at once instead of once for
    each block. Which words they are changes no result. Their number has a fixed bound, and so
    has the number of texts that are looked at to find them.
    """
    spark, column = texts.sparkSession, texts.columns[0]
    fraction = min(1.0, _TEXTS_FOR_COMMON_WORDS / max(1, texts.count()))
    frequent = (
        texts.sample(fraction, seed=0).select(F.explode(F.split(column, " ")).alias("word"))
        .where(f"length(word) between 1 and {_LONGEST_COMMON_WORD} and not contains(word, '{SPACE}')")
        .groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(_COMMON_WORDS)
        .select("word").toArrow()["word"].to_pylist())
    units_in = regex.compile(model.units).findall
    cut = {word: units_in(SPACE + word) for word in frequent}
    units = pa.table({"word": pa.array(sorted(set().union(*cut.values())), pa.string())})
    encoded = encode_words(spark.createDataFrame(units), model).toArrow()
    ids = {word: np.array(pieces, np.int32).tobytes() for word, pieces in zip(encoded["word"].to_pylist(), encoded["pieces"].to_pylist())}
    return CommonWords({word: b"".join(map(ids.__getitem__, parts)) for word, parts in cut.items()}, ids)


def _list_units(units: str, common: CommonWords):
    """Lists the units that the texts of each block need besides the common ones; some more than once."""

    def list_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units_in = regex.compile(units).findall
        words: dict[int, set[str]] = {}
        found: dict[int, set[str]] = {}
        held = 0

        def listed() -> Iterator[pa.RecordBatch]:
            for block in words.keys() | found.keys():
                distinct = found.pop(block, set())
                for word in words.pop(block, ()):
                    if word.isalpha():
                        distinct.add(SPACE + word)
                    else:
                        distinct.update(units_in(SPACE + word))
                part = pa.array(distinct.difference(common.units), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), block, np.int32)), part], ["block", "word"])

        for batch in batches:
            for first, length in slices(batch["text"]):
                own = batch.slice(first, length)
                for block, text in zip(own["block"].to_pylist(), own["text"].to_pylist()):
                    if _is_plain(text):
                        new, into = set(text.split(" ")).difference(common.words), words
                    else:
                        new, into = set(units_in(SPACE + text.replace(" ", SPACE))).difference(common.units), found
                    into.setdefault(block, set()).update(new)
                    held += len(new)
                if held > _WORDS_HELD:
                    yield from listed()
                    held = 0
        yield from listed()

    return list_units


def _look_up(columns: list[str], text: str, model: PieceModel, common: CommonWords):
    """Encodes the texts of a block with the common words and those that come before the texts.

    Those words come as their ids only, as the pieces spell the word.
    """
    units, spelled = model.units, [b.replace(b" ", SPACE.encode()) for b in model.spelled]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units_in = regex.compile(units).findall
        ids_of, known = dict(common.units), dict(common.words)
        spelling = pa.array(spelled, pa.binary())

        def encode(whole: str | None) -> bytes:
            if not whole:
                return b""
            if not _is_plain(whole):
                return b"".join(map(ids_of.__getitem__, units_in(SPACE + whole.replace(" ", SPACE))))
            words = whole.split(" ")
            if len(known) > len(common.words) + _KNOWN_WORDS:
                known.clear()
                known.update(common.words)
            for word in set(words).difference(known):
                # Most words are one unit, which need not be cut.
                known[word] = ids_of.get(SPACE + word) or b"".join(map(ids_of.__getitem__, units_in(SPACE + word)))
            return b"".join(map(known.__getitem__, words))

        for batch in batches:
            for is_text, part in zip(batch["is_text"].to_pylist(), batch["packed"]):
                rows = unpacked(part)
                if not is_text:
                    ids = rows["pieces"].flatten()
                    ends = np.cumsum([0, *rows["pieces"].value_lengths().to_pylist()])
                    words = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spelling.take(ids)), b"").cast(pa.string())
                    data, ends = ids.to_numpy().tobytes(), (4 * ends).tolist()
                    ids_of.update(zip(words.to_pylist(), [data[i:j] for i, j in zip(ends, ends[1:])]))
                    continue
                for first, length in slices(rows[text]):
                    own = rows.slice(first, length)
                    encoded = [encode(t) for t in own[text].to_pylist()]
                    offsets = np.cumsum([0, *map(len, encoded)]) // 4
                    pieces = pa.ListArray.from_arrays(
                        pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
                    yield pa.RecordBatch.from_arrays([*(own[c] for c in columns), pieces], [*columns, "pieces"])

    return look_up


def encode(docs: DataFrame, model_file: str, text_column: str = "text", blocks: int | None = None) -> DataFrame:
    """Adds ``pieces``, the piece ids of each whole text as the library gives them.

    NULL and empty texts have no pieces. Rows are dealt to ``blocks`` by a hash of all their
    columns; a task holds the distinct words of one block. An input column named ``pieces`` is
    replaced; all others stay, whatever their names.
    """
    model = read_model(model_file)
    docs = docs.drop("pieces")
    blocks = blocks or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    inner = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    rows = docs.toDF(*inner.values())
    hashed = [F.col(c) for c, kind in rows.dtypes if "map<" not in kind and kind != "variant"]
    text = inner[text_column]
    rows = rows.withColumn("block", F.pmod(F.xxhash64(*hashed), F.lit(blocks)).cast("int"))
    common = common_words(rows.select(text), model)
    needed = (
        rows.where(F.length(text) > 0).select("block", F.col(text).alias("text"))
        .mapInArrow(_list_units(model.units, common), "block int, word string")
        # Few words come twice from one task, so nothing is gained by grouping them before they are shuffled.
        .repartition("word").groupBy("word").agg(F.collect_set("block").alias("in_blocks"))
    )
    path = scratch_path(docs.sparkSession, "words")
    needed.write.parquet(path, compression="zstd")
    needed = docs.sparkSession.read.parquet(path)
    words = needed.join(encode_words(needed, model), "word").select(F.explode("in_blocks").alias("block"), "pieces")
    # Packed, texts and words take about half the space on their way to the blocks.
    together = [
        part.mapInArrow(pack_by("block"), "block int, packed binary").withColumn("is_text", F.lit(is_text))
        for part, is_text in ((words, False), (rows, True))]
    schema = rows.select(*inner.values(), F.array().cast("array<int>").alias("pieces")).schema
    return (
        together[0].union(together[1]).repartitionById(blocks, "block").sortWithinPartitions("is_text")
        .mapInArrow(_look_up(list(inner.values()), text, model, common), schema).toDF(*inner, "pieces")
    )


def decoded(pieces: Column, model: PieceModel) -> Column:
    """The text that piece ids stand for; ids of special pieces stand for nothing."""
    table = F.split(F.lit(",".join(b.hex() for b in model.spelled)), ",")
    spelled = F.unhex(F.array_join(F.transform(pieces, lambda i: F.get(table, i)), "")).cast("string")
    # Inside an array the text is spelled once, though it is used three times.
    return F.transform(F.array(spelled), lambda t: F.when(F.startswith(t, F.lit(" ")), F.substring(t, 2, 2**31 - 1)).otherwise(t))[0]
