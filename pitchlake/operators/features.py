"""Feature preparation as a saveable MLlib pipeline.

The custom stages keep all their state in ``Param`` values, so a fitted
pipeline saves and loads with the standard MLlib readers and writers, and
applying a loaded pipeline starts no new fitting. Their transforms are
Column expressions evaluated on the executors; no Python runs per row.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.columns import has_token, parse_rating, token_list
from pitchlake.operators.profiling import column_modes
from pitchlake.presets import FeatureSpec


class RatingParser(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replace rating texts such as ``89+3`` by their integer base rating, in place."""

    separators = Param(Params._dummy(), "separators", "regex of the modifier signs", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, separators="[+-]"):
        super().__init__()
        self._setDefault(separators="[+-]")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        sep = self.getOrDefault(self.separators)
        return df.withColumns({c: parse_rating(c, sep) for c in self.getInputCols()})


class TokenIndicators(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """One 0/1 column ``<prefix><token>`` per vocabulary token of a delimited list.

    The vocabulary is fixed, so the output width never depends on the data;
    unknown tokens are ignored and a NULL list gives all zeros.
    """

    tokens = Param(Params._dummy(), "tokens", "vocabulary in output order", TypeConverters.toListString)
    prefix = Param(Params._dummy(), "prefix", "output column prefix", TypeConverters.toString)
    delimiter = Param(Params._dummy(), "delimiter", "list delimiter", TypeConverters.toString)
    dropInput = Param(Params._dummy(), "dropInput", "drop the list column", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCol=None, tokens=None, prefix="Position_", delimiter=", ", dropInput=True):
        super().__init__()
        self._setDefault(prefix="Position_", delimiter=", ", dropInput=True)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        col = self.getInputCol()
        parts = token_list(col, self.getOrDefault(self.delimiter))
        prefix = self.getOrDefault(self.prefix)
        out = df.withColumns({f"{prefix}{t}": has_token(parts, t) for t in self.getOrDefault(self.tokens)})
        return out.drop(col) if self.getOrDefault(self.dropInput) else out


class ModeImputerModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills NULLs of each column with the mode fitted by ``ModeImputer``."""

    fillValues = Param(Params._dummy(), "fillValues", "JSON object: column -> fill value", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, fillValues=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def fills(self) -> dict:
        return json.loads(self.getOrDefault(self.fillValues))

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = {c: v for c, v in self.fills().items() if v is not None}
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fills.items()})


class ModeImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits each column's most frequent non-null value; ties go to the smallest value.

    All columns are profiled in one aggregate. A wholly null column has no
    mode and is left as it is.
    """

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> ModeImputerModel:
        cols = self.getInputCols()
        modes = {c: None for c in cols}
        if cols:
            for r in column_modes(df, cols).collect():
                modes[r.column_name] = r.mode_value
        return self._copyValues(ModeImputerModel(inputCols=cols, fillValues=json.dumps(modes)))


class UnknownAsLastCategory(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Give category indexes of missing values the last category's index, in place.

    The one-hot encoder drops the last category, so a missing value becomes all
    zeros and its block is as wide as without missing values. The number of
    categories comes from the metadata that the indexer leaves on its columns.
    """

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c in self.getInputCols():
            attributes = df.schema[c].metadata["ml_attr"]
            known = attributes["vals"][:-1] or attributes["vals"]  # the indexer adds one label for the unknown
            metadata = {"ml_attr": {**attributes, "vals": known}}
            out[c] = F.least(F.col(c), F.lit(float(len(known) - 1))).alias(c, metadata=metadata)
        return df.select(*[out.get(c, F.col(f"`{c}`")) for c in df.columns])


class ColumnRenamer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Rename columns, e.g. the label ``overall`` to ``outcome``."""

    mapping = Param(Params._dummy(), "mapping", "JSON object: old -> new name", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, mapping=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(json.loads(self.getOrDefault(self.mapping)))


class ColumnSelector(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Keep only the listed columns, in order (absent names are ignored)."""

    keep = Param(Params._dummy(), "keep", "columns to keep", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, keep=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.select(*[c for c in self.getOrDefault(self.keep) if c in df.columns])


UNSCALED = "features_unscaled"
FEATURES = "features"
LABEL_OUT = "outcome"


def feature_pipeline(spec: FeatureSpec, unseen_as_extra: bool = False) -> Pipeline:
    """The feature preparation as one MLlib ``Pipeline``.

    Stages: parse ratings; position indicators; fill categorical gaps with
    the mode; fill numeric gaps with the mean (integer columns take the
    truncated mean); index nominal and ordinal columns by falling frequency
    (ties alphabetical) and one-hot encode the nominal ones;
    assemble continuous, indicator, ordinal and one-hot parts in that order;
    divide by the sample standard deviation without centring; rename the
    label to ``outcome`` and keep the key columns.

    Only the ``mode_imputed`` columns are mode-filled. In the others NULL is no
    category: an ordinal column gives it the index after the last one, and a
    one-hot block all zeros. With ``unseen_as_extra`` False (fit and apply on the
    same rows) each block has k-1 positions. With it True (fit on training rows,
    apply to others) categories unseen in training are treated like NULL, and each
    block is k wide, so that the last seen category differs from them.
    """
    categorical = list(spec.nominal) + list(spec.ordinal)
    imputed = [c for c in spec.continuous if c != "year"]
    index_cols = [f"{c}_index" for c in spec.nominal]
    onehot_cols = [f"{c}_onehot" for c in spec.nominal]
    ordinal_index = [f"{c}_index" for c in spec.ordinal]
    assembled = list(spec.continuous) + list(spec.indicator_columns) + ordinal_index + onehot_cols
    stages = [
        RatingParser(inputCols=list(spec.ratings)),
        TokenIndicators(inputCol=spec.multi_valued, tokens=list(spec.tokens), prefix="Position_"),
        ModeImputer(inputCols=list(spec.mode_imputed)),
        Imputer(strategy="mean", inputCols=imputed, outputCols=imputed),
        # One indexer for all categorical columns: one pass over the data fits every vocabulary.
        StringIndexer(inputCols=categorical, outputCols=index_cols + ordinal_index, stringOrderType="frequencyDesc",
                      handleInvalid="keep"),
        *([] if unseen_as_extra else [UnknownAsLastCategory(inputCols=index_cols)]),
        # With kept unseen categories the indexer's k+1-th index is the unseen one; dropping the
        # last category turns it into all zeros and leaves k positions.
        OneHotEncoder(inputCols=index_cols, outputCols=onehot_cols, dropLast=True, handleInvalid="error"),
        VectorAssembler(inputCols=assembled, outputCol=UNSCALED, handleInvalid="error"),
        StandardScaler(inputCol=UNSCALED, outputCol=FEATURES, withMean=False, withStd=True),
        ColumnRenamer(mapping=json.dumps({spec.label: LABEL_OUT})),
        ColumnSelector(keep=[*spec.keep, "split", LABEL_OUT, UNSCALED, FEATURES]),
    ]
    return Pipeline(stages=stages)


def feature_inputs(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Only the columns the preparation reads, so scans and caches stay narrow."""
    wanted = [*spec.keep, "split", spec.label, *spec.continuous, spec.multi_valued, *spec.nominal, *spec.ordinal]
    seen: list[str] = []
    for c in wanted:
        if c in df.columns and c not in seen:
            seen.append(c)
    return df.select(*seen)


def as_arrays(df: DataFrame, *vector_cols: str) -> DataFrame:
    """Vectors to ``array<double>`` columns, for storage and comparison."""
    return df.withColumns({c: vector_to_array(F.col(c)) for c in vector_cols})


def feature_names(model: PipelineModel, spec: FeatureSpec) -> list[str]:
    """Name of every position of the assembled vector.

    Continuous column names, ``Position_<token>``, ``<ordinal>_index`` and
    ``<column>_onehot=<category>``, read from the fitted indexers' labels.
    """
    indexer = next(s for s in model.stages if s.__class__.__name__ == "StringIndexerModel")
    nominal_labels = indexer.labelsArray[: len(spec.nominal)]
    encoder = next(s for s in model.stages if s.__class__.__name__ == "OneHotEncoderModel")
    sizes = encoder.categorySizes
    names = list(spec.continuous) + list(spec.indicator_columns) + [f"{c}_index" for c in spec.ordinal]
    for c, labels, size in zip(spec.nominal, nominal_labels, sizes):
        names += [f"{c}_onehot={labels[i]}" for i in range(size - 1)]
    return names


def fitted_scales(model: PipelineModel) -> list[float]:
    """Sample standard deviation per feature position, from the fitted scaler."""
    scaler = next(s for s in model.stages if s.__class__.__name__ == "StandardScalerModel")
    return [float(x) for x in scaler.std.toArray()]


FIXED_STAGES = 2  # the first stages, which learn nothing: parsing ratings and position lists


def parse_inputs(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``df`` after the stages that learn nothing. Store it: every later pass then reads numbers instead of parsing texts."""
    return PipelineModel(feature_pipeline(spec).getStages()[:FIXED_STAGES]).transform(df)


def fit_parsed(parsed: DataFrame, spec: FeatureSpec, unseen_as_extra: bool = False) -> PipelineModel:
    """The preparation fitted on rows of :func:`parse_inputs`; it applies to unparsed rows like that of :func:`fit_features`."""
    stages = feature_pipeline(spec, unseen_as_extra).getStages()
    return PipelineModel([*stages[:FIXED_STAGES], *Pipeline(stages=stages[FIXED_STAGES:]).fit(parsed).stages])


def transform_parsed(model: PipelineModel, parsed: DataFrame) -> DataFrame:
    """What ``model`` makes of rows that :func:`parse_inputs` has parsed already."""
    return PipelineModel(model.stages[FIXED_STAGES:]).transform(parsed)


def fit_features(df: DataFrame, spec: FeatureSpec, unseen_as_extra: bool = False) -> PipelineModel:
    return feature_pipeline(spec, unseen_as_extra).fit(df)
