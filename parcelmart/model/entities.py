"""Source and staging schemas for the seven source entities."""

from __future__ import annotations

from dataclasses import dataclass

from parcelmart.model.spec import MEASURE_TYPE, MONEY_TYPE, Field, fields, text


@dataclass(frozen=True)
class Entity:
    """Definition of a source record type.

    `attributes` are staged alongside the business key, `unstaged` fields stay in the raw zone, and
    changes to `untracked` attributes do not create a new dimension version. Records of a `nested`
    entity are elements of an array in a document.
    """

    name: str
    singular: str
    source_system: str
    attributes: tuple[Field, ...]
    unstaged: tuple[Field, ...] = ()
    untracked: tuple[str, ...] = ()
    nested: bool = False

    @property
    def id(self) -> str:
        """Name of the business key column."""
        return f"{self.singular}_id"

    @property
    def key(self) -> str:
        """Name of the surrogate key column."""
        return f"{self.singular}_key"

    @property
    def version(self) -> str:
        """Name of the column holding the effective date of the dimension version that a delivery references."""
        return f"{self.singular}_version"

    @property
    def fields(self) -> tuple[Field, ...]:
        return (text(self.id, 50, required=True), *self.attributes)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def tracked(self) -> list[str]:
        return [
            field.name for field in self.attributes if field.name not in self.untracked
        ]

    @property
    def source_fields(self) -> tuple[Field, ...]:
        return (*self.fields, *self.unstaged)

    @property
    def source_columns(self) -> list[str]:
        return [field.name for field in self.source_fields]

    @property
    def source_schema(self) -> str:
        return ", ".join(
            f"{field.name} {field.source_type}" for field in self.source_fields
        )

    @property
    def read_order(self) -> list[str]:
        """Columns that sort records in the order they were read."""
        return ["row_id", "position"] if self.nested else ["row_id"]

    @property
    def record_schema(self) -> str:
        """DDL schema of a source record, including its read-order columns."""
        return f"row_id bigint, {'position int, ' if self.nested else ''}{self.source_schema}"

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


CUSTOMERS = Entity(
    "customers",
    "customer",
    "CSV",
    (
        text("customer_name", 200, required=True),
        text("gender", 20),
        Field("date_of_birth", "date"),
        text("phone", 50),
        text("email", 200),
        text("address", None),
        text("commune", 100),
        text("district", 100),
        text("province", 100),
        text("country", 100),
        text("postal_code", 20),
        text("customer_type", 50),
        Field("registration_date", "date"),
        text("loyalty_level", 50),
        text("preferred_contact", 50),
        Field("is_active", "boolean"),
    ),
    untracked=("registration_date",),
)

DRIVERS = Entity(
    "drivers",
    "driver",
    "CSV",
    (
        text("driver_name", 200),
        text("gender", 20),
        Field("date_of_birth", "date"),
        text("phone", 50),
        text("license_number", 50),
        text("license_type", 20),
        *fields("date", "license_expiry", "hire_date"),
        Field("experience_years", "int"),
        text("emergency_contact", 200),
        text("employment_type", 50),
        Field("rating", "decimal(3,2)"),
        text("status", 50),
        text("base_city", 100),
    ),
    untracked=("hire_date",),
)

VEHICLES = Entity(
    "vehicles",
    "vehicle",
    "API_JSON",
    (
        text("plate_number", 50),
        text("vehicle_type", 50),
        text("brand", 50),
        text("model", 100),
        Field("manufacture_year", "int", source_type="bigint"),
        *fields(
            MEASURE_TYPE, "capacity_kg", "capacity_volume_m3", source_type="double"
        ),
        text("fuel_type", 50),
        Field("fuel_efficiency", MEASURE_TYPE, source_type="double"),
        *fields("date", "last_service_date", "next_service_date", "insurance_expiry"),
        Field("gps_installed", "boolean", source_type="boolean"),
        text("status", 50),
    ),
    unstaged=(Field("purchase_date", "date"),),
    nested=True,
)

PACKAGES = Entity(
    "packages",
    "package",
    "JSON",
    (
        text("package_type", 50),
        *fields(
            MEASURE_TYPE,
            "weight_kg",
            "length_cm",
            "width_cm",
            "height_cm",
            "volume_cm3",
            source_type="double",
        ),
        text("size_category", 50),
        *fields(
            "boolean",
            "fragile",
            "hazardous",
            "temperature_control",
            source_type="boolean",
        ),
        Field("insurance_value", MONEY_TYPE, source_type="double"),
    ),
    unstaged=(Field("created_date", "date"),),
    nested=True,
)

ROUTES = Entity(
    "routes",
    "route",
    "SQLITE",
    (
        text("origin_country", 100),
        text("origin_province", 100),
        text("destination_country", 100),
        text("destination_province", 100),
        *fields(MEASURE_TYPE, "distance_km", "average_time_min", source_type="double"),
        text("road_type", 50),
        text("traffic_level", 50),
        Field("toll_required", "boolean", source_type="int"),
        text("region", 100),
    ),
)

WAREHOUSES = Entity(
    "warehouses",
    "warehouse",
    "SQLITE",
    (
        text("warehouse_name", 200, required=True),
        text("province", 100),
        text("country", 100),
        Field("capacity_packages", "int", source_type="int"),
        text("manager_name", 200),
        text("contact_number", 50),
        text("operational_status", 50),
    ),
)

# A delivery's four timestamps in expected chronological order, and the four components of its total cost.
DELIVERY_TIME_COLUMNS = (
    "pickup_time",
    "departure_time",
    "arrival_time",
    "delivery_time",
)
COST_COMPONENTS = ("base_cost", "fuel_cost", "toll_cost", "insurance_cost")

# Entities referenced by a delivery; each has an SCD Type 2 dimension.
DIMENSIONS = (CUSTOMERS, DRIVERS, VEHICLES, ROUTES, PACKAGES, WAREHOUSES)

# Delivery attributes and measures, loaded unchanged from staging into the fact table.
DELIVERY_DETAILS = (
    *fields("timestamp_ntz", *DELIVERY_TIME_COLUMNS),
    *fields(MEASURE_TYPE, "distance_km", "fuel_used_liters", source_type="double"),
    *fields(MONEY_TYPE, *COST_COMPONENTS, "total_delivery_cost", source_type="double"),
    text("payment_method", 50),
    text("payment_status", 50),
    text("delivery_status", 50),
    *fields(
        "boolean", "on_time_flag", "damaged_flag", "returned_flag", source_type="int"
    ),
)

DELIVERIES = Entity(
    "deliveries",
    "delivery",
    "SQLITE",
    (*(text(entity.id, 50) for entity in DIMENSIONS), *DELIVERY_DETAILS),
    unstaged=(Field("delivery_date", "date", source_type="date"),),
)

CSV_ENTITIES = (CUSTOMERS, DRIVERS)
JSON_ENTITIES = (VEHICLES, PACKAGES)
DATABASE_ENTITIES = (ROUTES, WAREHOUSES, DELIVERIES)
ENTITIES = (*CSV_ENTITIES, *JSON_ENTITIES, *DATABASE_ENTITIES)
