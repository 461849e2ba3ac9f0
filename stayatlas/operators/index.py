"""A full-text inverted index backed by three DataFrames, with BM25 scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayatlas.functions.text import tokens
from stayatlas.operators.joins import with_join_hint, skew_join
from stayatlas.schemas import SEARCHED_FIELDS
from stayatlas.sources.scratch import materialize, materialize_columns

K1, B = 1.2, 0.75


def build_postings(
    docs: DataFrame,
    vocabulary: Sequence[str] | None = None,
    fields: Sequence[str] = SEARCHED_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return term frequency ``tf`` and field length ``dl`` per ``field``, ``term`` and ``doc_id``.

    Terms are counted by run-length encoding each value's sorted tokens, which avoids a shuffle.
    If ``vocabulary`` is given, a value's out-of-vocabulary tokens form one posting with a null
    term, so that field totals stay correct.
    """
    field_values = docs.unpivot(["doc_id", *keep], list(fields), "field", "value")
    words = F.col("tokens")
    field_length = F.size("tokens")
    if vocabulary is not None:
        words = F.filter(words, lambda word: word.isin(vocabulary))
    run_ends = F.transform(
        "words", lambda word, i: F.when(~word.eqNullSafe(F.get("words", i + 1)), i + 1)
    )
    oov_run_end = F.when(F.size("words") < field_length, field_length)
    # An inner explode would make Catalyst add a filter that tokenises every value a second time.
    runs = (
        field_values.withColumn("tokens", tokens("value"))
        .withColumn("words", F.sort_array(words))
        .withColumn("ends", F.array_compact(F.array_append(run_ends, oov_run_end)))
        .withColumn("dl", field_length.cast("long"))
        .select("*", F.posexplode_outer("ends").alias("run", "end"))
        .where(F.col("end").isNotNull())
    )
    end = F.col("end")
    start = F.coalesce(F.get("ends", F.col("run") - 1), F.lit(0))
    term = F.get("words", end - 1)
    tf = (end - start).cast("long")
    return runs.select(
        "field", term.alias("term"), "doc_id", tf.alias("tf"), "dl", *keep
    )


def field_totals(postings: DataFrame, *group_keys: str) -> DataFrame:
    """Count non-empty docs (``n_docs``) and their ``tokens`` per field and ``group_keys``.

    Grouping by field length gives the doc count as tokens / length, avoiding a distinct count.
    """
    by_length = postings.groupBy("field", *group_keys, "dl").agg(
        F.sum("tf").alias("tokens")
    )
    return by_length.groupBy("field", *group_keys).agg(
        F.sum(F.expr("tokens div dl")).alias("n_docs"), F.sum("tokens").alias("tokens")
    )


def _idf() -> Column:
    doc_freq = F.col("df")
    return F.log(1 + (F.col("n_docs") - doc_freq + 0.5) / (doc_freq + 0.5))


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index: ``postings``, document frequencies (``terms``) and totals (``fields``)."""

    postings: DataFrame
    terms: DataFrame
    fields: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, vocabulary: Sequence[str] | None = None
    ) -> "SearchIndex":
        """Build an index for the current job, tokenising the docs only once."""
        materialize_func = materialize_columns if vocabulary is None else materialize
        return cls.of_postings(materialize_func(build_postings(docs, vocabulary)))

    @classmethod
    def of_postings(cls, postings: DataFrame) -> "SearchIndex":
        terms = postings.groupBy("field", "term").agg(F.count("*").alias("df"))
        totals = field_totals(postings)
        local_totals = postings.sparkSession.createDataFrame(
            totals.toArrow(), totals.schema
        )
        return cls(postings, terms, local_totals)

    def size(self) -> tuple[int, int]:
        """Return the largest per-field doc count and the total token count across all fields."""
        fields = self.fields.collect()
        return max((row.n_docs for row in fields), default=0), sum(
            row.tokens for row in fields
        )

    def restricted_to(self, docs: DataFrame) -> "SearchIndex":
        """Filter the index to the given docs and recompute its statistics."""
        filtered_postings = self.postings.join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        return self.of_postings(materialize(filtered_postings))

    def statistics(self) -> DataFrame:
        """Return ``terms`` with ``idf`` and each field's ``n_docs`` and mean length ``avgdl``."""
        mean_length = (F.col("tokens") / F.col("n_docs")).alias("avgdl")
        field_stats = F.broadcast(self.fields.select("field", "n_docs", mean_length))
        return self.terms.join(field_stats, "field").withColumn("idf", _idf())

    def term_scores(self, query_terms: Sequence[str] | DataFrame) -> DataFrame:
        """Compute BM25 ``score`` per field, term and doc_id for a short list or table of terms."""
        statistics = self.statistics()
        join_keys = ["field", "term"]
        if isinstance(query_terms, DataFrame):
            statistics = statistics.join(
                query_terms.select("term").distinct(), "term", "left_semi"
            )
            matches = skew_join(self.postings, with_join_hint(statistics), join_keys)
        else:
            in_query = F.col("term").isin(query_terms)
            matches = self.postings.where(in_query).join(
                F.broadcast(statistics.where(in_query)), join_keys
            )
        tf = F.col("tf")
        relative_length = F.col("dl") / F.col("avgdl")
        score = F.col("idf") * tf * (K1 + 1) / (tf + K1 * (1 - B + B * relative_length))
        return matches.select(*join_keys, "doc_id", score.alias("score"))
