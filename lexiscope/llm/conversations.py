"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant turn. Each
turn shrinks to a letter for its role and fault, a conversation to a signature of such letters. Read from
the end, the signatures form an automaton in which equal endings share their nodes. The cost of repairing an
ending, and the first edits of its best repair, are worked out once for each node and state of the grammar, and
serve every conversation with that ending. Signatures are sorted by their endings, so that a task needs to keep
only the nodes of the signature that it reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, tee
from operator import itemgetter

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lexiscope.llm.corpus import saved

WHITE = " \t\n\x0b\f\r"
FAULTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
#: What edits cost, and a truncated turn that stays.
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# What the grammar has read: nothing, a system turn, a user turn, or a whole pair.
_START, _SYSTEM, _USER, _PAIR = range(4)
_AFTER = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _PAIR, (_PAIR, "u"): _USER}
#: The turn that may be inserted, or that another may be made into, in each state.
_NEXT_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (_USER, _USER, _PAIR, _USER)
#: What ends a conversation in each state: its cost and edits.
_AT_END = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))
#: The letter of a turn that has to go. Others have that of their role, as a capital if they are truncated.
_GONE = "x"

Node = tuple[tuple[int, str, int], ...]


def turn_letter(initial: str, must_go: bool, truncated: bool) -> str:
    letter = initial if initial in ("s", "u", "a") else "o"
    return _GONE if must_go else letter.upper() if truncated else letter


def ending_node(letter: str, rest: Node | None) -> Node:
    """For each state: the least cost of repairing this turn and the rest, the edits up to this turn, and the state after it.

    Of equally cheap repairs it is the one that comes first as text."""
    after = [cost for cost, *_ in rest] if rest else [cost for cost, _ in _AT_END]
    extra = TRUNCATED * letter.isupper()

    def edits(state: int) -> Iterator[tuple[int, str, int]]:
        yield DELETE + after[state], "D", state
        if letter != _GONE:
            kept = _AFTER.get((state, letter.lower()))
            if kept is not None:
                yield extra + after[kept], "K", kept
            yield RELABEL + extra + after[_NEXT_STATE[state]], "R", _NEXT_STATE[state]

    node = []
    for state in range(4):
        found, inserted = [], state
        for n in range(3):  # after two insertions the grammar is where it was
            found += [(INSERT * n + cost, "I" * n + edit, to) for cost, edit, to in edits(inserted)]
            inserted = _NEXT_STATE[inserted]
        node.append(min(found))
    return tuple(node)


def cheapest_repairs(signatures: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits of each signature. Those with equal endings should follow each other."""
    nodes: list[Node] = []  # of the endings of the last signature, the shortest first
    last, answer = None, (0, "")
    for signature in signatures:
        if signature != last:
            shared = 0
            for a, b in zip(reversed(signature), reversed(last or "")):
                if a != b:
                    break
                shared += 1
            del nodes[shared:]
            for letter in reversed(signature[:len(signature) - shared]):
                nodes.append(ending_node(letter, nodes[-1] if nodes else None))
            state, audit = _START, []
            for node in reversed(nodes):
                _, edit, state = node[state]
                audit.append(edit)
            answer, last = (nodes[-1][_START][0] if nodes else 0, "".join(audit) + _AT_END[state][1]), signature
        yield answer


def _rows(batches) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)


def _batches(rows: Iterator[tuple], schema):
    """The rows in Arrow batches of a thousand."""
    import pyarrow as pa

    def batch(part):
        return pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(zip(*part), schema)], schema=schema)

    part = []
    for row in rows:
        part.append(row)
        if len(part) == 1_000:
            yield batch(part)
            part = []
    if part:
        yield batch(part)


def _id_types(df: DataFrame):
    """The type of conv_id for Spark and for Arrow."""
    kind = df.schema["conv_id"].dataType
    return kind.simpleString(), to_arrow_type(kind)


def _turns(turns: DataFrame) -> DataFrame:
    """The turns without nulls in role and text, and a digest of both."""
    blank = F.lit(" ")
    role, text = F.coalesce(F.col("role").cast("string"), blank), F.coalesce(F.col("text").cast("string"), blank)
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.unhex(F.md5(F.concat(F.length(role).cast("string"), blank, role, text))).alias("digest"))


def _by_conversation(rows: DataFrame, *order: str | Column) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def signatures(turns: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, its faults (gaps, blank, duplicate, truncated, illegal) and its signature."""
    kind, arrow_kind = _id_types(turns)
    last = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    small = _turns(turns).select("conv_id", "turn", "role", "digest", F.substring("role", 1, 1).alias("initial"), last.alias("last"))

    def read(batches):
        import pyarrow as pa

        schema = pa.schema([("conv_id", arrow_kind), *((c, pa.int64()) for c in FAULTS), ("signature", pa.string())])

        def conversations():
            for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
                seen, letters, before = set(), [], None
                low = high = None
                numbers = blank = duplicate = truncated = illegal = 0
                for _, turn, _, digest, initial, end in rows:
                    if turn is not None:
                        numbers += turn != high
                        low, high = turn if low is None else low, turn
                    is_blank, again = not end, digest in seen
                    cut = not is_blank and not again and end not in ".!?"
                    blank, duplicate, truncated = blank + is_blank, duplicate + (again and not is_blank), truncated + cut
                    illegal += before is not None and before + initial not in ("su", "ua", "au")
                    seen.add(digest)
                    letters.append(turn_letter(initial, is_blank or again, cut))
                    before = initial
                yield conv_id, 0 if low is None else high - low + 1 - numbers, blank, duplicate, truncated, illegal, "".join(letters)

        yield from _batches(conversations(), schema)

    return _by_conversation(small, F.col("turn").asc_nulls_first(), "role", "digest").mapInArrow(
        read, f"conv_id {kind}, {' long, '.join(FAULTS)} long, signature string")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of turns(conv_id, turn, role, text, ...), with its faults and its cheapest repair.

    Turns are in the order of turn, nulls first, and those with equal numbers in that of role. A turn's first
    fault counts: blank (no text but white space), duplicate (role and text seen before), truncated (the text
    doesn't end in '.', '!' or '?'). gaps: missing turn numbers; illegal: neighbours whose roles may not follow
    each other. audit has a letter for each edit: K keeps a turn at no cost, R makes it a user or assistant turn
    for 2, D deletes it for 3, as blank and duplicate turns must be, and I inserts an empty turn for 2; a
    truncated turn that stays costs 1 more. cost is their sum. Null roles and texts count as one blank, rows
    with a null conv_id as one conversation.

    A conversation's turns are read one after the other, so only its letters and digests are held in memory.
    """
    kind, arrow_kind = _id_types(turns)
    read = saved(signatures(turns))
    ending = F.reverse("signature")
    # a frequent signature is spread over tasks by the conversations' ids
    ordered = read.select("conv_id", "signature").repartitionByRange(ending, "conv_id").sortWithinPartitions(ending)

    def repaired(batches):
        import pyarrow as pa

        rows, again = tee(_rows(batches))
        schema = pa.schema([("conv_id", arrow_kind), ("cost", pa.int64()), ("audit", pa.string())])
        yield from _batches(((conv_id, *answer) for (conv_id, _), answer in zip(rows, cheapest_repairs(map(itemgetter(1), again)))), schema)

    repairs = ordered.mapInArrow(repaired, f"conv_id {kind}, cost long, audit string")
    return saved(read.drop("signature").join(repairs, read["conv_id"].eqNullSafe(repairs["conv_id"])).drop(repairs["conv_id"]))


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """conv_id, turn, role and text of the repaired conversations, numbered from 0.

    audits: audit_conversations(turns). The turns of a conversation lie in order in one partition.
    """
    kind, arrow_kind = _id_types(turns)
    texts = _turns(turns).withColumn("audit", F.lit(None).cast("string"))
    edits = audits.select("conv_id", *[F.lit(None).cast(texts.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "digest")], "audit")

    def edited(batches):
        import pyarrow as pa

        def turns_of(rows):
            state, at = _START, 0
            audit = next(rows)[5]
            for _, _, role, text, _, _ in chain(rows, [(None,) * 6]):
                while audit[at:at + 1] == "I":
                    yield _NEXT_ROLE[state], ""
                    state, at = _NEXT_STATE[state], at + 1
                edit, at = audit[at:at + 1], at + 1
                if edit == "K":
                    yield role, text
                    state = _AFTER[state, role[0]]
                elif edit == "R":
                    yield _NEXT_ROLE[state], text
                    state = _NEXT_STATE[state]

        schema = pa.schema([("conv_id", arrow_kind), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        yield from _batches(((conv_id, n, role, text) for conv_id, rows in groupby(_rows(batches), itemgetter(0))
                             for n, (role, text) in enumerate(turns_of(rows))), schema)

    return _by_conversation(texts.unionByName(edits), F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "digest").mapInArrow(
        edited, f"conv_id {kind}, turn long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and sha256, the digest of a conversation's lines 'role:text', for the result of repair_conversations().

    The digest runs on from turn to turn, so no conversation is held in memory. Those without turns are absent."""
    kind, arrow_kind = _id_types(repaired)

    def digested(batches):
        import hashlib

        import pyarrow as pa

        def digests():
            for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
                digest = hashlib.sha256()
                for n, (_, _, role, text) in enumerate(rows):
                    digest.update(f"{chr(10) if n else ''}{role}:{text}".encode())
                yield conv_id, digest.hexdigest()

        yield from _batches(digests(), pa.schema([("conv_id", arrow_kind), ("sha256", pa.string())]))

    return repaired.mapInArrow(digested, f"conv_id {kind}, sha256 string")
