"""Incrementally refresh the four batch analyses in the result store as dumps add, resend and update reviews."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    grouping,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from starsift.files import HadoopPath
from starsift.functions.sentiment import score_to_fixed_point
from starsift.functions.times import review_time, review_year
from starsift.jobs.merge import (
    TIE_BREAKERS,
    extract_history_versions,
    extract_dump_versions,
    parse_dump,
)
from starsift.llm.key_filter import split_by_keys
from starsift.operators.keyed_results import fill_null_business_id, to_keyed_items
from starsift.operators.keywords import (
    StopWords,
    count_keywords_in_fragments,
    frequency_order,
    split_text_on_spaces,
)
from starsift.operators.ranking import top_k
from starsift.operators.ratings import weighted_mean_stars
from starsift.operators.sentiment import Lexicon, pooled_mean_sentiment, with_sentiment
from starsift.operators.versions import get_latest_records
from starsift.schemas import REVIEW_SCHEMA
from starsift.sources.keyed_table import KeyedTable, AdditiveTable
from starsift.sources.result_store import ResultStore
from starsift.workspace import materialized, run_concurrently

_VERSION_SCHEMA = f"{REVIEW_SCHEMA}, line_no bigint"
_TOTALS_SCHEMA = (
    "business_id string, year int, stars double, review_count bigint, points bigint"
)


class IncrementalAnalysis:
    """Maintains the latest version of each review under ``path``, and their analyses in the result store.

    Versions are ranked by review time. Ties prefer dump lines over typed rows, then higher line numbers.
    Merges are therefore idempotent and independent of the order in which dumps are applied.

    Only the versions that a load inserts or supersedes are analysed. They are added to or subtracted from
    integer totals, so retractions leave no rounding error. Each load's changes are first saved as a
    write-ahead log, so an interrupted load is completed before the next one starts.

    Most reviews have a single version. Conflicts are detected by id, so only their texts need a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        store_path: str,
        lexicon: Lexicon,
        stop_words: StopWords,
    ):
        self._spark = spark
        self._path = path
        self._lexicon = lexicon
        self._stop_words = stop_words
        self.store = ResultStore(spark, store_path)
        self.reviews = KeyedTable(
            spark, f"{path}/reviews", _VERSION_SCHEMA, ["review_id"]
        )
        self._totals = AdditiveTable(
            spark, f"{path}/totals", _TOTALS_SCHEMA, ["business_id", "year", "stars"]
        )
        self._keywords = AdditiveTable(
            spark, f"{path}/keywords", "keyword string, occurrences bigint", ["keyword"]
        )
        self._open_load = HadoopPath(spark, f"{path}/open_load")

    def merge_history(self, reviews: DataFrame) -> None:
        """Merge typed ``reviews``. Rows without an id go to ``<path>/quarantined_rows``."""
        self._merge(
            extract_history_versions(
                reviews, f"{self._path}/quarantined_rows"
            ).withColumn("line_no", lit(None))
        )

    def merge_dump(self, lines: DataFrame) -> None:
        """Merge numbered ``lines``. Malformed ones and those without an id go to ``<path>/quarantined_lines``."""
        with materialized(parse_dump(lines), "parsed-dump") as dump:
            self._merge(
                extract_dump_versions(
                    dump, f"{self._path}/quarantined_lines", parsed=True
                )
            )

    def _merge(self, versions: DataFrame) -> None:
        self._complete_open_load()
        observation = Observation()
        ids = _find_conflicting_ids(versions, self.reviews.unmerged()).observe(
            observation, count("*").alias("ids")
        )
        with materialized(ids, "contested-ids") as conflicting_ids:
            n_conflicts = observation.get["ids"]
            schema = self.reviews.schema
            candidates, non_conflicting = split_by_keys(
                versions, conflicting_ids, "review_id", n_conflicts
            )
            incoming = get_latest_records(
                candidates, ["review_id"], ["review_time", "line_no", *TIE_BREAKERS]
            ).to(schema)
            changes = _build_changelog(
                incoming, self.reviews.lookup(conflicting_ids, n_conflicts)
            )
            changes = changes.unionByName(
                non_conflicting.to(schema).withColumn("sign", lit(1))
            )
            changes.write.mode("overwrite").parquet(f"{self._path}/changes")
        self._open_load.replace_text(f"load {self.reviews.writes()}")
        self._complete_open_load()

    def _complete_open_load(self) -> None:
        if not (load_id := self._open_load.read_text()):
            return
        changes = self._spark.read.schema(f"{_VERSION_SCHEMA}, sign int").parquet(
            f"{self._path}/changes"
        )
        sign = col("sign")
        year = review_year(col("date")).alias("year")
        deltas = (
            with_sentiment(fill_null_business_id(changes), self._lexicon)
            .groupBy("business_id", year, "stars")
            .agg(
                F.sum(sign).alias("review_count"),
                F.sum(sign * score_to_fixed_point(col("sentiment"))).alias("points"),
            )
        )
        fragments = changes.select(
            sign, explode(split_text_on_spaces()).alias("text")
        ).groupBy("text")
        updates = {
            self._totals: deltas,
            self._keywords: count_keywords_in_fragments(
                fragments.agg(F.sum(sign).alias("count")), self._stop_words
            ),
            self.reviews: changes.filter(sign > 0),
        }
        upserts = [
            partial(table.upsert, df, load_id)
            for table, df in updates.items()
            if not table.has_load(load_id)
        ]
        run_concurrently(self._spark, *upserts)
        items = _changed_business_items(self._totals.last_touched("business_id"))
        self.store.put(items.unionByName(self._keyword_items()), removed=col("removed"))
        self._open_load.replace_text("")

    def _keyword_items(self) -> DataFrame:
        top_keywords = top_k(
            self._keywords.read().filter("occurrences > 0"), 10, frequency_order()
        )
        existing_keys = (
            self.store.read()
            .filter("analysis_type = 'keywords'")
            .select("analysis_type", "key")
        )
        combined = to_keyed_items(top_keywords, "keywords").unionByName(
            existing_keys, allowMissingColumns=True
        )
        items = combined.groupBy("analysis_type", "key").agg(
            F.max("value").alias("value")
        )
        return items.withColumn("removed", isnull("value"))


def _find_conflicting_ids(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the review ids in ``incoming`` that are duplicated or already present in ``existing``."""
    ids = incoming.select("review_id", lit(True).alias("offered")).union(
        existing.select("review_id", lit(False))
    )
    has_conflict = bool_or("offered") & (count("*") > 1)
    return (
        ids.groupBy("review_id")
        .agg(has_conflict.alias("contested"))
        .filter("contested")
        .select("review_id")
    )


def _build_changelog(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new or newer incoming versions with ``sign`` 1, and the existing versions they supersede with -1."""

    def pack_version(versions: DataFrame, name: str, sign: int) -> DataFrame:
        return versions.select(
            "review_id", struct("*", lit(sign).alias("sign")).alias(name)
        )

    def sort_key(version: Column) -> Column:
        tie_breakers = (
            version[name].alias(name) for name in ("line_no", *TIE_BREAKERS)
        )
        return struct(review_time(version["date"]).alias("time"), *tie_breakers)

    new, old = col("new"), col("old")
    joined = pack_version(incoming, "new", 1).join(
        pack_version(existing, "old", -1), "review_id", "left"
    )
    return joined.filter(old.isNull() | (sort_key(new) > sort_key(old))).select(
        inline(array_compact(array(new, old)))
    )


def _changed_business_items(totals: DataFrame) -> DataFrame:
    """Return rating, sentiment and yearly rating items whose ``totals`` changed, marking empty groups ``removed``."""
    is_empty = F.sum("review_count") == 0
    is_overall = col("overall")
    groups = totals.groupingSets(
        [["business_id"], ["business_id", "year"]], "business_id", "year"
    ).agg(
        (grouping("year") == 1).alias("overall"),
        bool_or("changed").alias("changed"),
        is_empty.alias("removed"),
        weighted_mean_stars().alias("avg_rating"),
        when(~is_empty, pooled_mean_sentiment()).alias("avg_sentiment"),
    )
    analyses = {
        "avg_rating": is_overall,
        "sentiment": is_overall,
        "temporal_trends": ~is_overall,
    }
    return to_keyed_items(groups.filter("changed"), analyses, "removed")
