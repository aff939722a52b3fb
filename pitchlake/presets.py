"""Fixed names for the player-rating snapshot tables.

The jobs read column roles from the ``column_specs`` table where they can;
the lists below are the values that are part of the job definitions
themselves and must not drift.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Position tokens that become Position_<token> indicator features, in feature order.
POSITION_TOKENS = (
    "CF", "LW", "LM", "RM", "RW", "ST", "GK", "CM", "CDM", "RB", "CB", "CAM", "LB", "RWB", "LWB",
)

# The 27 position-rating text columns (base rating plus an optional +n / -n modifier), in header order.
RATING_COLUMNS = (
    "ls", "st", "rs", "lw", "lf", "cf", "rf", "rw", "lam", "cam", "ram", "lm", "lcm", "cm",
    "rcm", "rm", "lwb", "ldm", "cdm", "rdm", "rwb", "lb", "lcb", "cb", "rcb", "rb", "gk",
)

# Columns the stand-alone cleaning recipe removes before anything else.
CLEANING_DROPPED_COLUMNS = (
    "player_url", "player_face_url", "club_logo_url", "club_flag_url", "nation_logo_url",
    "nation_flag_url", "player_id", "short_name", "dob", "club_name", "club_jersey_number",
    "club_loaned_from", "nationality_name", "nation_jersey_number", "body_type", "real_face",
    "goalkeeping_speed", "club_contract_valid_until",
)

# Columns that the loader adds to the source columns.
LINEAGE_COLUMNS = ("source_file", "loaded_at")

KEY = ("player_id", "source_file")
VERSION_COLUMN = "loaded_at"
LABEL = "overall"

# Seed of the script's reproducible sampling and splitting.
SEED = 3407


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles of one feature preparation.

    ``continuous`` keeps header order with ``year`` last; ``ratings`` are the
    continuous columns stored as rating text; ``mode_imputed`` are the nominal
    columns whose gaps are filled with the column's mode before indexing.
    """

    label: str
    continuous: tuple[str, ...]
    ratings: tuple[str, ...]
    multi_valued: str
    tokens: tuple[str, ...]
    nominal: tuple[str, ...]
    ordinal: tuple[str, ...]
    mode_imputed: tuple[str, ...]
    keep: tuple[str, ...] = field(default=("player_id", "year", "club_joined"))

    @property
    def indicator_columns(self) -> tuple[str, ...]:
        return tuple(f"Position_{t}" for t in self.tokens)


def feature_spec_from_rows(rows: list[tuple[str, int | None, str]]) -> FeatureSpec:
    """Build the player FeatureSpec from (column_name, header_position, role) rows.

    Rows come from the small, fixed-size ``column_specs`` table. Continuous
    columns are ordered by header position, and columns the loader adds
    (no header position, such as ``year``) go last.
    """
    def ordered(role: str) -> tuple[str, ...]:
        picked = [(pos if pos is not None else 10**9, name) for name, pos, r in rows if r == role]
        return tuple(name for _, name in sorted(picked))

    continuous = ordered("continuous")
    return FeatureSpec(
        label=ordered("label")[0],
        continuous=continuous,
        ratings=tuple(c for c in continuous if c in RATING_COLUMNS),
        multi_valued=ordered("multi_valued")[0],
        tokens=POSITION_TOKENS,
        nominal=ordered("nominal"),
        ordinal=ordered("ordinal"),
        mode_imputed=tuple(c for c in ordered("nominal") if c in ("league_name", "club_position")),
    )
