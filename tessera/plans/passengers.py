"""Passenger manifest jobs: current table, profiling, imputation, features and the two
preprocessing profiles that turn manifests into model-ready tables.

The manifest arrives as several loads; a passenger may appear again in a later correction file.
Every job below works on the *current* passengers (latest ``loaded_at`` per ``PassengerId``)
unless it says it profiles the raw table.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import columns as C
from tessera.operators import encode, impute, profile, scale
from tessera.operators.dedup import latest_per_key
from tessera.operators.joins import small_side
from tessera.session import new_output_dir
from tessera.sources.csv import read_csv_with_quarantine, write_csv
from tessera.sources.tables import read_table, write_parquet

KEY = "PassengerId"
VERSION = "loaded_at"
IMPUTE_BY = ("Pclass", "Sex")
SCALED = ("Age", "Fare", "SibSp", "Parch", "FamilySize")
# Fixed encoding of Sex in the hand-rule profile.
SEX_MAP = {"female": 0, "male": 1}

PASSENGER_SCHEMA = T.StructType(
    [
        T.StructField("PassengerId", T.LongType(), False),
        T.StructField("Survived", T.IntegerType(), False),
        T.StructField("Pclass", T.IntegerType(), False),
        T.StructField("Name", T.StringType(), False),
        T.StructField("Sex", T.StringType(), False),
        T.StructField("Age", T.DoubleType(), True),
        T.StructField("SibSp", T.IntegerType(), False),
        T.StructField("Parch", T.IntegerType(), False),
        T.StructField("Ticket", T.StringType(), False),
        T.StructField("Fare", T.DoubleType(), True),
        T.StructField("Cabin", T.StringType(), True),
        T.StructField("Embarked", T.StringType(), True),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)


@dataclass(frozen=True)
class TabularProfile:
    """The edge rules that separate the two preprocessing profiles."""

    name: str
    mode_ties: str  # impute.FIRST_SEEN or impute.SMALLEST
    missing_title: str | None  # what a name without a title gives before bucketing
    missing_deck: str | None  # deck category of a missing cabin (None: no category at all)
    dummy_order: str  # encode.FIRST_SEEN or encode.SORTED
    dummy_type: str  # "int" or "boolean"
    sex_encoding: str  # "map" (fixed, unknown values fail) or "label" (sorted codes)
    scale_missing: str  # scale.PROPAGATE or scale.SKIP
    keep_columns: tuple[str, ...] | None = field(default=None)


BASE_COLUMNS = ("Survived", "Pclass", "Age", "Sex_encoded", "Fare", "SibSp", "Parch", "FamilySize", "IsAlone", "HasCabin")
# Model-ready columns of the library profile, in output order; absent ones are skipped.
LIBRARY_COLUMNS = BASE_COLUMNS + (
    "Embarked_C", "Embarked_Q", "Embarked_S",
    "Title_Master", "Title_Miss", "Title_Mr", "Title_Mrs", "Title_Rare",
    "Deck_A", "Deck_B", "Deck_C", "Deck_D", "Deck_E", "Deck_F", "Deck_G",
)

NATIVE = TabularProfile(
    name="native",
    mode_ties=impute.FIRST_SEEN,
    missing_title="Unknown",
    missing_deck="Unknown",
    dummy_order=encode.FIRST_SEEN,
    dummy_type="int",
    sex_encoding="map",
    scale_missing=scale.PROPAGATE,
)
LIBRARY = TabularProfile(
    name="library",
    mode_ties=impute.SMALLEST,
    missing_title=None,
    missing_deck=None,
    dummy_order=encode.SORTED,
    dummy_type="boolean",
    sex_encoding="label",
    scale_missing=scale.SKIP,
    keep_columns=LIBRARY_COLUMNS,
)


# ---------------------------------------------------------------------------------------------
# Building blocks


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw manifest rows as stored, repeats and corrections included."""
    return read_table(spark, data_dir, "passengers")


def current(raw: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Each passenger once: the row with the latest ``loaded_at``.

    ``columns`` keeps only those columns (plus the key and the version). Rows equal in key and
    version are copies, so projecting first gives the same rows, and the scan reads only what the
    job needs: the merge packs its columns into one struct, which column pruning cannot see into.
    """
    if columns is not None:
        raw = raw.select(KEY, VERSION, *[c for c in columns if c not in (KEY, VERSION)])
    return latest_per_key(raw, KEY, VERSION)


def load_current(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    return current(load(spark, data_dir), columns)


def with_title(df: DataFrame, missing_title: str | None = None, out: str = "Title") -> DataFrame:
    """Bucketed title: Mr, Miss, Mrs, Master kept (case-sensitive), anything else or none is Rare."""
    return df.withColumn(out, C.bucket_rare(C.extract_title("Name", missing_title)))


def with_derived(df: DataFrame, prof: TabularProfile = NATIVE) -> DataFrame:
    """HasCabin, FamilySize, IsAlone (taken before any scaling), Title and Deck."""
    family = C.sum_columns(["SibSp", "Parch"], 1)
    return (
        df.withColumn("HasCabin", C.presence_flag("Cabin"))
        .withColumn("FamilySize", family.cast("int"))
        .withColumn("IsAlone", C.equals_flag(family, 1))
        .transform(lambda d: with_title(d, prof.missing_title))
        .withColumn("Deck", C.first_char("Cabin", prof.missing_deck))
    )


def impute_age(df: DataFrame, flag: str | None = None) -> DataFrame:
    """Fill missing Age with the exact median of the passenger's (Pclass, Sex) group."""
    return impute.impute_group_median(df, "Age", IMPUTE_BY, flag=flag)


def impute_embarked(df: DataFrame, ties: str = impute.FIRST_SEEN, flag: str | None = None) -> DataFrame:
    """Fill missing Embarked with the most frequent port under the given tie rule."""
    return impute.impute_mode(df, "Embarked", ties, order_col=KEY, flag=flag)


def check_sex_values(df: DataFrame, allowed=tuple(SEX_MAP)) -> None:
    """Fail before any output is written when Sex holds a value outside the fixed map."""
    bad = df.where(~F.coalesce(F.col("Sex").isin(*allowed), F.lit(False))).select("Sex").limit(1).collect()
    if bad:
        raise ValueError(f"Sex value outside the encoding map: {bad[0]['Sex']!r}")


@dataclass(frozen=True)
class Fitted:
    """What preprocessing learns from passengers, to be applied to the same or to others."""

    medians: DataFrame  # age by class and sex
    port: str | None
    sex_codes: DataFrame | None
    categories: dict[str, list]
    scaling: dict[str, dict]

    def save(self, path: str) -> None:
        """Write the values as tables below ``path``."""
        self.medians.write.parquet(f"{path}/age_medians")
        if self.sex_codes is not None:
            self.sex_codes.write.parquet(f"{path}/sex_codes")
        values = json.dumps({"port": self.port, "categories": self.categories, "scaling": self.scaling})
        self.medians.sparkSession.createDataFrame([(values,)], "fitted string").write.text(f"{path}/values")

    @classmethod
    def load(cls, spark: SparkSession, path: str, prof: TabularProfile) -> Fitted:
        """Read back what ``save`` wrote for a profile."""
        values = json.loads(spark.read.text(f"{path}/values").first()["value"])
        codes = small_side(spark.read.parquet(f"{path}/sex_codes")) if prof.sex_encoding == "label" else None
        return cls(small_side(spark.read.parquet(f"{path}/age_medians")), values["port"], codes, values["categories"], values["scaling"])


def complete(df: DataFrame, prof: TabularProfile, medians: DataFrame, port: str | None) -> DataFrame:
    """Fill ages and ports from fitted values and add the derived columns."""
    df = impute.impute_group_median(df, "Age", IMPUTE_BY, medians)
    return with_derived(impute.impute_constant(df, "Embarked", port), prof)


def fit_preprocessing(cur: DataFrame, prof: TabularProfile, stage_dir: str | None = None) -> tuple[Fitted, DataFrame]:
    """Fit all values on current passengers. Returns them and the completed passengers.

    With ``stage_dir`` the completed table is written there once, so that every later fit is a
    column-pruned scan of it and not another merge and imputation.
    """
    medians = small_side(impute.group_median(cur, "Age", IMPUTE_BY))
    port, _ = impute.column_mode(cur, "Embarked", prof.mode_ties, KEY)
    df = complete(cur, prof, medians, port)
    if stage_dir is not None:
        df = write_parquet(df, f"{stage_dir}/derived")
    codes = None
    if prof.sex_encoding == "map":
        check_sex_values(df)
    else:
        codes = small_side(encode.label_codes(df, "Sex"))
    categories = {col: encode.fit_categories(df, col, prof.dummy_order, order_col=KEY) for col in ("Embarked", "Title", "Deck")}
    return Fitted(medians, port, codes, categories, scale.fit_zscore(df, SCALED)), df


def encode_completed(df: DataFrame, fitted: Fitted, prof: TabularProfile, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode and standardise completed passengers; ``keep`` names columns to carry along in front."""
    if fitted.sex_codes is None:
        df = df.withColumn("Sex_encoded", C.map_encode("Sex", SEX_MAP))
    else:
        df = encode.label_encode(df, "Sex", "Sex_encoded", fitted.sex_codes)
    dummy_cols = []
    for col, cats in fitted.categories.items():
        df = encode.one_hot(df, col, cats, prefix=col, dtype=prof.dummy_type)
        dummy_cols += encode.dummy_names(col, cats)
    df = scale.zscore(df, SCALED, fitted.scaling, prof.scale_missing)
    wanted = list(BASE_COLUMNS) + dummy_cols
    if prof.keep_columns is not None:
        present = set(df.columns)
        wanted = [c for c in prof.keep_columns if c in present]
    return df.select(*keep, *wanted)


def preprocess(cur: DataFrame, prof: TabularProfile, stage_dir: str | None = None) -> DataFrame:
    """Impute, derive, encode and standardise current passengers into a model-ready table."""
    fitted, df = fit_preprocessing(cur, prof, stage_dir)
    return encode_completed(df, fitted, prof)


def write_model_table(df: DataFrame, path: str) -> DataFrame:
    """Write a model-ready table as a header CSV folder and return it read back with its schema."""
    write_csv(df, path)
    back, _ = read_csv_with_quarantine(df.sparkSession, path, df.schema)
    return back


# ---------------------------------------------------------------------------------------------
# Jobs


def passengers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all manifest loads into the current passenger table and write it."""
    out = new_output_dir(spark, "passengers_current")
    return write_parquet(load_current(spark, data_dir), out)


def passengers_age_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median age per (Pclass, Sex): the statistic that fills missing ages."""
    med = impute.group_median(load_current(spark, data_dir, ("Pclass", "Sex", "Age")), "Age", IMPUTE_BY)
    return med.select("Pclass", "Sex", F.col("median_Age").alias("median_age"),
                      F.col("values").alias("ages"), F.col("rows").alias("passengers"))


def passengers_age_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median age per (Pclass, Sex) for very large inputs (rank error <= n/10000)."""
    med = impute.group_median(load_current(spark, data_dir, ("Pclass", "Sex", "Age")), "Age", IMPUTE_BY, exact=False)
    return med.select("Pclass", "Sex", F.col("median_Age").alias("approx_median_age"), F.col("values").alias("ages"))


def passengers_impute_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current passenger's Age with missing values filled from the group median."""
    cur = load_current(spark, data_dir, ("Pclass", "Sex", "Age"))
    cur = write_parquet(cur, new_output_dir(spark, "passengers_impute_age"))  # the medians and the result scan it
    return impute_age(cur, flag="imputed").select(KEY, "Age", "imputed")


def passengers_embarked_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent port under the first-seen and the smallest-value tie rules."""
    cur = load_current(spark, data_dir, ("Embarked",))
    counts = impute.value_counts(cur, "Embarked", KEY)
    first = counts.orderBy(F.col("count").desc(), F.col("first_seen").asc()).limit(1)
    small = counts.orderBy(F.col("count").desc(), F.col("Embarked").asc()).limit(1)
    rules = spark.createDataFrame([("first_seen",), ("smallest",)], "rule string")
    picks = first.select(F.lit("first_seen").alias("rule"), "Embarked", "count").unionByName(
        small.select(F.lit("smallest").alias("rule"), "Embarked", "count")
    )
    return rules.join(F.broadcast(picks), "rule", "left").select(
        "rule", F.col("Embarked").alias("port"), F.col("count").cast("bigint").alias("count")
    )


def passengers_impute_embarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current passenger's port with missing values filled by the first-seen mode."""
    return impute_embarked(load_current(spark, data_dir, ("Embarked",)), flag="imputed").select(KEY, "Embarked", "imputed")


def passengers_sex_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encoding table of Sex: sorted-order codes and passengers per value."""
    codes = encode.label_codes(load_current(spark, data_dir, ("Sex",)), "Sex")
    return codes.select("Sex", "code", F.col("rows").alias("passengers"))


def passengers_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 columns for every observed port, title and deck (native derivations)."""
    cur = load_current(spark, data_dir, ("Embarked", "Name", "Cabin", "SibSp", "Parch"))
    cur = write_parquet(cur, new_output_dir(spark, "passengers_one_hot"))  # each fit below scans it
    df = with_derived(impute_embarked(cur), NATIVE)
    names = []
    for col in ("Embarked", "Title", "Deck"):
        cats = encode.fit_categories(df, col, encode.FIRST_SEEN, order_col=KEY)
        df = encode.one_hot(df, col, cats, prefix=col, dtype="int")
        names += encode.dummy_names(col, cats)
    return df.select(KEY, *names)


def passengers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the numeric features after age imputation, nulls skipped in the fit."""
    df = impute_age(load_current(spark, data_dir, ("Pclass", "Sex", "Age", "Fare", "SibSp", "Parch")))
    df = df.withColumn("FamilySize", C.sum_columns(["SibSp", "Parch"], 1))
    df = scale.zscore(df, SCALED, missing=scale.SKIP, suffix="_z")
    return df.select(KEY, *[c + "_z" for c in SCALED])


def passengers_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the raw manifest: row count and every column's position, name and type."""
    return profile.table_shape(load(spark, data_dir))


def passengers_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column for the raw table and after imputing Age and Embarked."""
    raw = load(spark, data_dir)
    filled = impute_embarked(impute_age(current(raw)))
    filled = filled.withColumn("HasCabin", C.presence_flag("Cabin"))
    return profile.null_counts(raw, "raw").unionByName(profile.null_counts(filled, "imputed"))


def passengers_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of the numeric manifest columns."""
    cols = ["PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
    return profile.describe(load_current(spark, data_dir, tuple(cols)), cols)


def passengers_scaled_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample std of the library profile's standardised columns, rounded to 6 places."""
    table = run_preprocess(spark, data_dir, LIBRARY, new_output_dir(spark, "passengers_scaled_moments"))
    stats = table.agg(*[F.avg(c).alias(f"{c}__m") for c in SCALED], *[F.stddev_samp(c).alias(f"{c}__s") for c in SCALED])
    rows = stats.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__m").alias("mean"), F.col(f"{c}__s").alias("std")) for c in SCALED])
        ).alias("r")
    )
    return rows.select(
        "r.column_name",
        (F.bround("r.mean", 6) + F.lit(0.0)).alias("mean"),
        (F.bround("r.std", 6) + F.lit(0.0)).alias("std"),
    )


def passengers_distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct port, title and deck values in first-seen order (the native dummy order)."""
    cur = load_current(spark, data_dir, ("Embarked", "Name", "Cabin", "SibSp", "Parch"))
    cur = write_parquet(cur, new_output_dir(spark, "passengers_distinct_categories"))
    df = with_derived(impute_embarked(cur), NATIVE)
    parts = [
        profile.distinct_values(df, col, KEY).select(
            F.lit(col).alias("column_name"), "value", "rank", F.col("first_seen").alias("first_passenger")
        )
        for col in ("Embarked", "Title", "Deck")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def passengers_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five current passengers by PassengerId. Only their rows are merged."""
    raw = load(spark, data_dir)
    ids = profile.head(raw.select(KEY).distinct(), KEY, 5)
    return profile.head(current(raw.join(F.broadcast(ids), KEY, "left_semi")), KEY, 5)


def passengers_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last five current passengers by PassengerId, in ascending order. Only their rows are merged."""
    raw = load(spark, data_dir)
    ids = profile.tail(raw.select(KEY).distinct(), KEY, 5)
    return profile.tail(current(raw.join(F.broadcast(ids), KEY, "left_semi")), KEY, 5)


def passengers_rare_title_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-class passengers with a known age whose title is outside the common list."""
    df = load_current(spark, data_dir, ("Pclass", "Age", "Name")).withColumn("Title", C.extract_title("Name"))
    kept = df.where((F.col("Pclass") == 1) & F.col("Age").isNotNull() & C.not_in("Title", C.COMMON_TITLES))
    return kept.select(KEY, "Name", "Age", "Title")


def passengers_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cabin flag, family size, alone flag, bucketed title and deck per current passenger."""
    return with_derived(load_current(spark, data_dir, ("SibSp", "Parch", "Cabin", "Name")), NATIVE).select(KEY, "HasCabin", "FamilySize", "IsAlone", "Title", "Deck")


def run_preprocess(spark: SparkSession, data_dir: str, prof: TabularProfile, base: str) -> DataFrame:
    """Merge the manifest into the current table once (written below ``base``), then preprocess it
    with ``prof``, staging the derived table below ``base`` too."""
    if prof.sex_encoding == "map":  # before anything is written
        check_sex_values(load_current(spark, data_dir, ("Sex",)))
    cur = write_parquet(load_current(spark, data_dir), f"{base}/current")
    return preprocess(cur, prof, f"{base}/stages")


def passengers_preprocess_native(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-rule profile: model-ready table written as a header CSV folder, returned read back."""
    base = new_output_dir(spark, "passengers_preprocess_native")
    return write_model_table(run_preprocess(spark, data_dir, NATIVE, base), f"{base}/model_ready")


def passengers_preprocess_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library-style profile: fixed list of at most 25 columns, written as a header CSV folder."""
    base = new_output_dir(spark, "passengers_preprocess_library")
    return write_model_table(run_preprocess(spark, data_dir, LIBRARY, base), f"{base}/model_ready")


def passengers_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the current passengers through header CSV files with the declared schema.

    Rows that fail the schema are written to a quarantine folder beside the data.
    """
    base = new_output_dir(spark, "passengers_csv_load")
    write_csv(load_current(spark, data_dir), f"{base}/csv")
    rows, quarantine = read_csv_with_quarantine(spark, f"{base}/csv", PASSENGER_SCHEMA)
    quarantine.write.parquet(f"{base}/quarantine")
    return rows
