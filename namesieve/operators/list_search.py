"""Find the watchlist entries whose names resemble each record's.

Records and entries carry the three match keys. A *candidate* is a struct of one entry's columns
and its `name_score` with the record. A record's *contenders* are the candidates that could be its
best match. Only name scores within the boost of its highest matter, and for each score at most
three entries, however large the list: the earliest, the earliest with the record's birth date,
and the earliest with its nationality.

A list that passes a size check is broadcast, and the records are searched where they lie, with no
shuffle and so no skew. A larger list is joined by shuffling. Names meet on the same keys either
way, so no result depends on the size of the list.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat_ws,
    inline,
    lit,
    min_by,
    octet_length,
    posexplode,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from namesieve.functions.key_index import KeyIndex, band_scheme, piece_scheme
from namesieve.functions.keys import MATCH_KEYS
from namesieve.functions.lcs import NameIndex, EncodedNames
from namesieve.operators import name_join
from namesieve.operators.keyed import lookup, union_all
from namesieve.operators.name_join import STRICT_MIN_SCORE
from namesieve.rules import BOOST, MAX_SCORE, MatchRules
from namesieve.sources.storage import materialize

# Each task holds the list and an index of it, about 100 MB at these limits.
BROADCAST_ENTRIES = 100_000
BROADCAST_BYTES = 32 * 2**20

# What a record can have in common with an entry besides a similar name.
_AGREEMENTS = ((), ("dob_key",), ("nationality_key",))
# A join at a low floor prunes little, so it looks for the closest entry at these scores in turn.
_CLOSEST_LADDER = (68, 57, 35, 1)

# Takes some people's match keys, and gives the `row`, `name_score` and `place` of their contenders.
_Finder = Callable[[pd.DataFrame], pd.DataFrame]


@dataclass(frozen=True)
class Floors:
    """The name scores from which no entry may be missed. A search may also return lower ones."""

    name_alone: int
    with_agreement: int

    @classmethod
    def of(cls, rules: MatchRules, pair_score: int) -> "Floors":
        """The floors from which an entry can reach a pair score."""
        return cls(pair_score, rules.lowest_name_score(pair_score))

    @property
    def is_strict(self) -> bool:
        """Whether intact pieces of a name single out its partners."""
        return self.with_agreement >= STRICT_MIN_SCORE


def prepare_search(
    entries: DataFrame,
    broadcast_entries: int = BROADCAST_ENTRIES,
    approximate: bool = False,
) -> "BroadcastSearch | ShuffledSearch":
    """Choose the search by the measured size of the entries."""
    entry_bytes = octet_length(to_json(struct("*")))
    count, size = entries.agg(F.count("*"), F.sum(entry_bytes)).first()
    if count <= broadcast_entries and (size or 0) <= BROADCAST_BYTES:
        return BroadcastSearch(entries, approximate)
    return ShuffledSearch(entries, approximate)


class BroadcastSearch:
    """Searches a list of checked size inside each task. Works on streams too."""

    def __init__(self, entries: DataFrame, approximate: bool):
        self._entries = entries
        self._approximate = approximate
        table = entries.toArrow().sort_by("entry_no").combine_chunks()
        self._shared = entries.sparkSession.sparkContext.broadcast(table)

    def with_candidate(self, records: DataFrame, floors: Floors) -> DataFrame:
        """One row per record and similar entry, which is in a new column `candidate`."""
        shared = self._shared
        floor = floors.with_agreement

        @arrow_udf("array<struct<other_name: string, name_score: int>>")
        def listed_names(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            names = shared.value["name_key"].unique()
            index = NameIndex(names.to_pylist())
            for batch in batches:
                found = _search(partial(index.search, floor=floor), batch.to_pandas())
                yield _collect_per_record(
                    len(batch), found, pa.table({"other_name": names}), "listed"
                )

        similar = records.select("*", inline(listed_names("name_key")))
        listed = broadcast(_key_entries_by_name(self._entries))
        return similar.join(listed, "other_name").select(
            *records.columns, _candidate_struct()
        )

    def with_contenders(self, records: DataFrame, floors: Floors) -> DataFrame:
        """The records with a new array column `contenders`, empty where there are none."""
        if floors.is_strict or self._approximate:
            return self._contested(records, partial(_build_key_finder, floors))
        search = partial(NameIndex.search, floor=floors.with_agreement, margin=BOOST)
        return self._contested(records, partial(_build_letter_finder, search))

    def with_closest(self, records: DataFrame, rules: MatchRules) -> DataFrame:
        """The records with the `contenders` for their closest entry, however far that is."""
        rivals = np.array(
            [rules.lowest_name_score(max(best, 1)) for best in range(MAX_SCORE + 1)]
        )
        search = partial(NameIndex.closest, rivals=rivals)
        return self._contested(records, partial(_build_letter_finder, search))

    def release(self) -> None:
        """Free every copy of the list."""
        self._shared.destroy()

    def _contested(
        self, records: DataFrame, finder_of: Callable[[pd.DataFrame], _Finder]
    ) -> DataFrame:
        shared = self._shared
        fields = [
            *self._entries.schema.fields,
            StructField("name_score", IntegerType()),
        ]

        @arrow_udf(ArrayType(StructType(fields)))
        def contenders(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            find = finder_of(
                shared.value.select(MATCH_KEYS).to_pandas().reset_index(names="place")
            )
            for batch in batches:
                people = pa.table(list(batch), names=MATCH_KEYS).to_pandas()
                yield _collect_per_record(
                    len(people), find(people), shared.value, "place"
                )

        return records.withColumn("contenders", contenders(*MATCH_KEYS))


def _build_letter_finder(search: Callable, entries: pd.DataFrame) -> _Finder:
    """Searches all listed names at once. A pandas merge matches null with null, as the rules do."""
    entries["listed"], names = pd.factorize(entries["name_key"])
    index = NameIndex(names.tolist())
    groups = [["listed", *keys] for keys in _AGREEMENTS]
    # The entries are in list order, so the first of each group is its earliest.
    firsts = [entries.drop_duplicates(group)[[*group, "place"]] for group in groups]

    def find(people: pd.DataFrame) -> pd.DataFrame:
        found = _search(partial(search, index), people["name_key"]).join(people, "row")
        return _get_earliest_entries([found.merge(first) for first in firsts])

    return find


def _build_key_finder(floors: Floors, entries: pd.DataFrame) -> _Finder:
    """Looks a name up among everybody, and at the lower floor among those who agree with it."""
    routes = []
    for banding, keys in enumerate(_AGREEMENTS):
        floor = floors.with_agreement if keys else floors.name_alone
        first = entries.drop_duplicates(["name_key", *keys])
        scheme = piece_scheme(floor) if floors.is_strict else band_scheme(banding)
        index = KeyIndex(
            EncodedNames(first["name_key"].tolist()),
            _block_hashes(first, keys),
            *scheme,
        )
        routes.append((keys, floor, index, first["place"].to_numpy()))

    def find(people: pd.DataFrame) -> pd.DataFrame:
        people = people.dropna(subset="name_key")
        names = EncodedNames(people["name_key"].tolist())
        kinds = []
        for keys, floor, index, places in routes:
            row, listed, score = index.search(names, _block_hashes(people, keys), floor)
            found = {
                "row": people.index[row],
                "name_score": score,
                "place": places[listed],
            }
            kinds.append(pd.DataFrame(found))
        return _get_earliest_entries(kinds)

    return find


def _block_hashes(people: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    hashes = (pd.util.hash_array(people[key].to_numpy(object)) for key in keys)
    return sum(hashes, np.zeros(len(people), np.uint64))


def _search(search: Callable, names: pd.Series) -> pd.DataFrame:
    """Each `row` with each `listed` name that is found for it. Equal names are searched once."""
    codes, distinct = pd.factorize(names)
    code, listed, score = search(distinct.tolist())
    similar = pd.DataFrame({"code": code, "listed": listed, "name_score": score})
    return pd.DataFrame({"row": names.index, "code": codes}).merge(similar, on="code")


def _get_earliest_entries(kinds: Sequence[pd.DataFrame]) -> pd.DataFrame:
    """Per record, name score and kind of agreement, the `place` of the earliest entry."""
    firsts = [
        kind.groupby(["row", "name_score"], as_index=False)["place"].min()
        for kind in kinds
    ]
    return pd.concat(firsts).drop_duplicates()


def _collect_per_record(
    count: int, found: pd.DataFrame, values: pa.Table, place: str
) -> pa.Array:
    """For each of `count` records, a list of the `values` found for it, with their name scores."""
    found = found.sort_values("row").astype({"name_score": np.int32})
    items = values.take(found[place].to_numpy()).append_column(
        "name_score", [found["name_score"]]
    )
    offsets = found["row"].searchsorted(np.arange(count + 1)).astype(np.int32)
    fields = [column.combine_chunks() for column in items.columns]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, items.column_names)
    )


class ShuffledSearch:
    """Searches a list of any size by joins, with the same results as `BroadcastSearch`.

    The records are read twice: for their distinct identities, and to join the findings back.
    """

    def __init__(self, entries: DataFrame, approximate: bool):
        self._entries = materialize(entries, "list-entries")
        self._approximate = approximate

    def with_candidate(self, records: DataFrame, floors: Floors) -> DataFrame:
        """One row per record and similar entry, which is in a new column `candidate`."""
        names = self._name_pairs(
            self._identities(records), floors, None, approximate=False
        )
        similar = lookup(
            records, materialize(names, "similar-names"), ["name_key"], "inner"
        )
        listed = _key_entries_by_name(self._entries)
        return similar.join(listed, "other_name").select(
            *records.columns, _candidate_struct()
        )

    def with_contenders(self, records: DataFrame, floors: Floors) -> DataFrame:
        """The records with a new array column `contenders`, null where there are none."""
        found = self._contenders(self._identities(records), floors, self._approximate)
        return lookup(records, found, MATCH_KEYS)

    def with_closest(self, records: DataFrame, rules: MatchRules) -> DataFrame:
        """The records with the `contenders` for their closest entry, however far that is."""
        *steps, last = (Floors.of(rules, score) for score in _CLOSEST_LADDER)
        unsettled, found = self._identities(records), []
        for floors in steps:
            reached = array_max("contenders.name_score") >= floors.name_alone
            found.append(self._contenders(unsettled, floors).where(reached))
            rest = lookup(unsettled, found[-1], MATCH_KEYS, "left_anti")
            unsettled = materialize(rest, "identities")
        found.append(self._contenders(unsettled, last))
        return lookup(records, union_all(found), MATCH_KEYS)

    def release(self) -> None:
        """Nothing is held in memory."""

    @staticmethod
    def _identities(records: DataFrame) -> DataFrame:
        # In the order of their names they compress better, here and in the shuffles that follow.
        identities = (
            records.select(*MATCH_KEYS).distinct().sortWithinPartitions(*MATCH_KEYS)
        )
        return materialize(identities, "identities").where(col("name_key").isNotNull())

    def _contenders(
        self, identities: DataFrame, floors: Floors, approximate: bool = False
    ) -> DataFrame:
        first_listed = min_by("entry", "entry.entry_no").alias("entry")
        listed = _key_entries_by_name(self._entries, _explode_blocking_keys())
        earliest = listed.groupBy("other_name", "block").agg(first_listed)
        names = self._name_pairs(identities, floors, BOOST, approximate)
        with_entry = partial(
            lookup, table=earliest, keys=["other_name", "block"], how="inner"
        )
        if "block" in names.columns:
            # These pairs carry their identity and are few for each, so one shuffle gathers them.
            similar = with_entry(names).repartition(*MATCH_KEYS)
        else:
            similar = lookup(identities, names, ["name_key"], "inner")
            similar = with_entry(similar.select("*", _explode_blocking_keys()))
        contenders = (
            similar.groupBy(*MATCH_KEYS, "name_score", "block")
            .agg(first_listed)
            .groupBy(*MATCH_KEYS)
            .agg(collect_list(_candidate_struct()).alias("contenders"))
        )
        # Once stored their size is known, and if it is small the records need not be shuffled.
        return materialize(contenders, "contenders")

    def _name_pairs(
        self,
        identities: DataFrame,
        floors: Floors,
        margin: int | None,
        approximate: bool,
    ) -> DataFrame:
        """All similar names, or with a `margin` at least those that can be among the contenders."""
        sides = [
            side.withColumnRenamed("name_key", "name")
            for side in (identities, self._entries)
        ]
        floor = when(col("block") == "", floors.name_alone).otherwise(
            floors.with_agreement
        )
        carried = [(), ()] if margin is None else [MATCH_KEYS[1:], ["entry_no"]]
        blocked = [
            side.select("name", *more, _explode_blocking_keys()).withColumn(
                "floor", floor
            )
            for side, more in zip(sides, carried, strict=True)
        ]
        if floors.is_strict:
            pairs = name_join.join_on_segments(*blocked, margin=margin)
        elif approximate:
            pairs = name_join.join_on_bands(*blocked, margin=margin)
        else:
            names = [side.select("name") for side in sides]
            pairs = name_join.join_on_length(
                *names, floors.with_agreement, margin or MAX_SCORE
            )
        return pairs.withColumnRenamed("name", "name_key")


def _explode_blocking_keys() -> Column:
    """Repeats a person for their groups: everybody (''), their birth date and their nationality."""
    labels = [concat_ws("=", *map(lit, keys), *keys) for keys in _AGREEMENTS]
    return posexplode(array(*labels)).alias("banding", "block")


def _key_entries_by_name(entries: DataFrame, *more: Column) -> DataFrame:
    entry = struct("*").alias("entry")
    return entries.select(col("name_key").alias("other_name"), entry, *more)


def _candidate_struct() -> Column:
    return struct("entry.*", "name_score").alias("candidate")
