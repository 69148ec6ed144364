"""Composite encoder that converts prepared features into numeric model input."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from riskloom.functions.sql import double_array
from riskloom.operators.encoding import (
    MISSING_LEVEL,
    LevelEncoder,
    OneHotEncoder,
    TargetEncoder,
    count_levels,
)
from riskloom.operators.frames import with_expressions, select_columns
from riskloom.operators.lookup import Lookup
from riskloom.operators.preparation import PREPARED_FEATURES
from riskloom.operators.scaling import Scale, Standardizer
from riskloom.runtime import checkpoint, run_concurrently, stored
from riskloom.schema import ID, LABEL
from riskloom.sources.outputs import Output

ONE_HOT_COLUMNS = (
    "client_gender",
    "loan_contract_type",
    "client_marital_status",
    "accompany_client",
    "client_housing_type",
)
TARGET_ENCODED_COLUMNS = (
    "client_occupation",
    "type_organization",
    "client_income_type",
)
ORDINAL_COLUMNS = ("client_education", "cleint_city_rating")

# The two day counts are redundant with age_years and employment_years.
MODEL_FEATURES = tuple(
    name for name in PREPARED_FEATURES if name not in ("age_days", "employed_days")
)


@dataclass(frozen=True)
class FeatureEncoder:
    """One-hot encodes low-cardinality categoricals, target encodes high-cardinality ones, ordinal encodes ordered
    ones and standardises the rest. `target` and `ordinal` are None when they have no input columns.
    """

    features: list[str]
    one_hot: OneHotEncoder
    target: TargetEncoder | None
    ordinal: LevelEncoder | None
    standardizer: Standardizer

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
    ) -> "FeatureEncoder":
        """Fit on labelled training rows with a `fold` column. All encoders share one level-count aggregation."""
        one_hot_cols, target_encoded_cols, ordinal_cols = (
            [name for name in group if name in features]
            for group in (ONE_HOT_COLUMNS, TARGET_ENCODED_COLUMNS, ORDINAL_COLUMNS)
        )
        numeric_cols = [
            name
            for name in features
            if name not in (*one_hot_cols, *target_encoded_cols, *ordinal_cols)
        ]
        null_levels = dict.fromkeys(
            [*one_hot_cols, *target_encoded_cols], MISSING_LEVEL
        ) | dict.fromkeys(ordinal_cols)

        def fit_categorical_encoders() -> list:
            counts_df = (
                checkpoint(count_levels(train_df, null_levels, "fold", LABEL))
                if null_levels
                else None
            )
            return run_concurrently(
                train_df.sparkSession,
                lambda: (
                    OneHotEncoder.from_counts(counts_df, one_hot_cols)
                    if one_hot_cols
                    else OneHotEncoder({})
                ),
                lambda: (
                    TargetEncoder.from_counts(counts_df, target_encoded_cols)
                    if target_encoded_cols
                    else None
                ),
                lambda: (
                    LevelEncoder.from_counts(counts_df, ordinal_cols)
                    if ordinal_cols
                    else None
                ),
            )

        encoders, standardizer = run_concurrently(
            train_df.sparkSession,
            fit_categorical_encoders,
            lambda: Standardizer.fit(train_df, numeric_cols),
        )
        return cls(list(features), *encoders, standardizer)

    @property
    def numbers(self) -> list[str]:
        """Features that are not one-hot encoded and so keep their original column name."""
        return [name for name in self.features if name not in self.one_hot.levels]

    @property
    def names(self) -> dict[str, str]:
        """Ordered mapping from encoded column name to feature name."""
        columns = [*self.one_hot.dummy_columns(), *self.numbers]
        return dict(zip(columns, [*self.one_hot.dummies(), *self.numbers]))

    def transform(self, prepared_df: DataFrame, fold: str = "0") -> DataFrame:
        """Replace the features with their encoded values and append the one-hot columns.

        Pass the fold column name as `fold` when the input contains rows the encoder was fitted on.
        """
        scaled_cols = list(self.standardizer.scales)
        dummy_exprs = self.one_hot.dummy_columns()
        # Each lookup join copies rows field by field, so pack the already encoded features into two arrays first.
        array_exprs = {
            "_scaled": double_array(scaled_cols),
            "_dummies": f"array({', '.join(dummy_exprs.values())})",
        }
        encoded_df = with_expressions(
            self.standardizer.transform(prepared_df), **array_exprs
        )
        if self.target:
            encoded_df = self.target.transform(encoded_df, fold)
        if self.ordinal:
            encoded_df = self.ordinal.with_codes(
                encoded_df, list(self.ordinal.usual_codes)
            )
        return with_expressions(
            encoded_df,
            **{name: f"_scaled[{i}]" for i, name in enumerate(scaled_cols)},
            **{
                name: f"double({name})"
                for name in ORDINAL_COLUMNS
                if name in self.features
            },
            **{name: f"_dummies[{i}]" for i, name in enumerate(dummy_exprs)},
        ).drop(*array_exprs)

    def save(self, output: Output) -> None:
        encoders = {"target_rates": self.target, "level_codes": self.ordinal}
        output.section("encoders").write_all(
            **{
                name: encoder.lookup.table
                for name, encoder in encoders.items()
                if encoder
            }
        )
        settings = {
            "features": self.features,
            "one_hot": asdict(self.one_hot),
            "target": self.target
            and {"columns": self.target.columns, "prior": self.target.prior},
            "ordinal": self.ordinal and self.ordinal.usual_codes,
            "scales": self.standardizer.scales,
        }
        output.write_json("encoders/settings", settings)

    @classmethod
    def load(cls, output: Output) -> "FeatureEncoder":
        settings = output.read_json("encoders/settings")

        def load_lookup(name: str) -> Lookup:
            return Lookup.of(output.read(f"encoders/{name}"))

        return cls(
            settings["features"],
            OneHotEncoder(**settings["one_hot"]),
            settings["target"]
            and TargetEncoder(load_lookup("target_rates"), **settings["target"]),
            settings["ordinal"]
            and LevelEncoder(load_lookup("level_codes"), settings["ordinal"]),
            Standardizer(
                {name: Scale(*scale) for name, scale in settings["scales"].items()}
            ),
        )


def encode_sides(
    split_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> tuple[DataFrame, FeatureEncoder]:
    """Fit the encoders on the training split and encode both splits. Expects prepared rows with `split` and `fold`."""
    features_df = stored(
        select_columns(split_df, ID, "split", "fold", *features, LABEL)
    )
    encoder = FeatureEncoder.fit(features_df.filter("split = 'train'"), features)
    return encoder.transform(features_df, fold="fold"), encoder
