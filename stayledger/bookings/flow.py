"""Compose the stages of the booking pipeline."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stayledger.bookings.cleaning import (
    clean_bookings,
    clean_fx_rates,
    clean_ids,
    clean_properties,
)
from stayledger.bookings.outputs import kept_rows, label_unknown_channels, modelled_rows
from stayledger.bookings.pricing import apply_latest_fx_rates
from stayledger.bookings.schema import BOOKING_COLUMNS, IS_MALFORMED, PRICED_COLUMNS
from stayledger.bookings.validation import (
    DEFAULT_LIMITS,
    MALFORMED_RULE,
    ORPHAN_RULE,
    ValidationLimits,
    build_booking_rules,
    group_listings_by_property,
    with_nights,
)
from stayledger.functions.sql import with_columns, unpivot, filter_without_pushdown
from stayledger.operators.duplicates import flag_duplicates_after_first
from stayledger.operators.joins import count_keys, lookup, repeated_keys
from stayledger.operators.rules import Rule, first_failure_reason, passes_all_rules
from stayledger.operators.sizing import fits_broadcast, repartition_small_input
from stayledger.sinks.scratch import stage
from stayledger.sources.tables import ParquetTables, Tables


@dataclass(frozen=True)
class BookingFlow:
    """The booking pipeline, exposing each stage from raw to modelled as a lazily built DataFrame.

    ``tables`` supplies ``raw_bookings``, ``raw_properties`` and ``raw_fx_rates``. Each has string columns plus a
    unique, sortable ``row_id`` that records the source order.
    """

    tables: Tables
    limits: ValidationLimits = DEFAULT_LIMITS
    lenient_dates: bool = False
    selection: str | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        limits: ValidationLimits = DEFAULT_LIMITS,
    ) -> "BookingFlow":
        """Create a flow over the Parquet tables in ``data_dir``."""
        return cls(ParquetTables(spark, data_dir), limits)

    def where(self, condition: str) -> "BookingFlow":
        """Return a flow restricted to bookings whose cleaned values satisfy ``condition``.

        Other rows are filtered out before any shuffle, but still count as earlier occurrences for deduplication.
        """
        return replace(
            self,
            selection=(
                f"({self.selection}) AND ({condition})" if self.selection else condition
            ),
        )

    @cached_property
    def raw(self) -> DataFrame:
        return repartition_small_input(self.tables["raw_bookings"], "row_id")

    @cached_property
    def raw_updates(self) -> DataFrame:
        return repartition_small_input(self.tables["booking_updates"], "update_id")

    @cached_property
    def properties(self) -> DataFrame:
        return clean_properties(self.tables["raw_properties"])

    @cached_property
    def fx_rates(self) -> DataFrame:
        return clean_fx_rates(self.tables["raw_fx_rates"])

    @cached_property
    def cleaned(self) -> DataFrame:
        """The bookings with typed values."""
        cleaned_df = clean_bookings(self.raw, lenient_dates=self.lenient_dates)
        return (
            filter_without_pushdown(cleaned_df, self.selection)
            if self.selection
            else cleaned_df
        )

    @cached_property
    def rules(self) -> list[Rule]:
        can_be_malformed = IS_MALFORMED in self.raw.columns
        return [MALFORMED_RULE] * can_be_malformed + build_booking_rules(self.limits)

    @cached_property
    def judged(self) -> DataFrame:
        """Validated bookings: the cleaned values, all rule input columns and ``rejection_reason``."""
        return self._judged_against(
            group_listings_by_property(self.properties).drop("listings")
        )

    @cached_property
    def saved(self) -> DataFrame:
        """:attr:`judged` with each property's ``listings``, materialised to shared storage for reuse by all outputs."""
        return stage(self._judged_against(group_listings_by_property(self.properties)))

    @cached_property
    def kept(self) -> DataFrame:
        """Bookings that passed validation, with unknown channels labelled."""
        return kept_rows(self.judged)

    @cached_property
    def priced(self) -> DataFrame:
        """Valid bookings with their number of nights and revenue in ZAR."""
        return apply_latest_fx_rates(self.kept, self.fx_rates).selectExpr(
            "row_id", *PRICED_COLUMNS
        )

    @cached_property
    def priced_with_orphans(self) -> DataFrame:
        """Priced bookings without the orphan check, for steps that join the properties table anyway."""
        valid_df = self._marked.where(
            passes_all_rules(rule for rule in self.rules if rule.number != ORPHAN_RULE)
        )
        return apply_latest_fx_rates(label_unknown_channels(valid_df), self.fx_rates)

    @cached_property
    def modelled(self) -> DataFrame:
        """Priced bookings enriched with property details."""
        return modelled_rows(
            self._with(
                group_listings_by_property(self.properties),
                self.priced_with_orphans,
                "inner",
            )
        )

    def modelled_from_saved(self, carry: Sequence[str] = ()) -> DataFrame:
        """Build modelled rows from :attr:`saved` without a shuffle, placing the ``carry`` columns first."""
        valid_df = kept_rows(self.saved).select(
            *carry, *BOOKING_COLUMNS, "num_nights", "listings"
        )
        return modelled_rows(apply_latest_fx_rates(valid_df, self.fx_rates), carry)

    @cached_property
    def source_systems(self) -> DataFrame:
        """The ``source_system`` of each registered ``file_id``."""
        return self.tables["extract_files"].selectExpr("file_id", "source_system")

    def _judged_against(self, listings: DataFrame) -> DataFrame:
        return with_columns(
            self._with(listings, self._marked, "left"),
            rejection_reason=first_failure_reason(self.rules),
        )

    def _with(self, listings: DataFrame, bookings: DataFrame, how: str) -> DataFrame:
        return lookup(
            bookings,
            listings,
            "property_id",
            how,
            spread_by="row_id",
            counts=self._key_counts[1],
        )

    @cached_property
    def _marked(self) -> DataFrame:
        return with_nights(
            flag_duplicates_after_first(
                self.cleaned, self._key_counts[0], ["booking_id"], "row_id"
            )
        )

    @cached_property
    def _key_counts(self) -> tuple[DataFrame, DataFrame]:
        """Duplicate booking ids with their first ``row_id``, and row counts per property.

        The property counts are only read if the properties table is too large to broadcast. In that case, a single
        narrow scan computes both.
        """
        ids_df = clean_ids(self.tables["raw_bookings"])
        if MALFORMED_RULE in self.rules:
            ids_df = ids_df.where(f"NOT {IS_MALFORMED}")
        if fits_broadcast(group_listings_by_property(self.properties)):
            return repeated_keys(
                ids_df, ["booking_id"], _first="min(row_id)"
            ), count_keys(ids_df, ["property_id"])
        unpivoted_df = unpivot(
            ids_df, ["row_id"], {name: name for name in ("booking_id", "property_id")}
        )
        counts_df = stage(
            count_keys(
                unpivoted_df, ["column_name", "value"], _first="min(row_id)"
            ).where("num_copies > 1")
        )
        return tuple(
            counts_df.where(f"column_name = '{name}'").selectExpr(
                f"value AS {name}", "num_copies", "_first"
            )
            for name in ("booking_id", "property_id")
        )
