"""Look up unit types in the registry and determine which delivery fields to pseudonymize."""

from pyspark.sql import DataFrame

from regvault.functions.metadata import DEFAULT_LANGUAGE, localized_text
from regvault.functions.sql import struct_expr


def with_unit_types(
    descriptors: DataFrame, unit_types: DataFrame, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Enrich descriptors with the registered definitions of the unit types they reference.

    Adds `identifier_units`, one per identifier, and `measure_unit`; unregistered types resolve to
    null. `unit_id_type` and `value_id_type` are the pseudonym namespaces for ids and values.

    The registry is small and does not grow with the data, so it is collected into a single map,
    which also allows lookups inside the identifier array.
    """
    definition = struct_expr(
        id_type="id_type",
        short_name="short_name",
        label=localized_text("name", language),
        description=localized_text("description", language),
        data_type="data_type",
        format="format",
        domain_description=localized_text("domain_description", language),
        key_type=struct_expr(
            name="unit_type",
            label=localized_text("type_name", language),
            description=localized_text("type_description", language),
        ),
    )
    registry = unit_types.coalesce(1).selectExpr(
        f"map_from_entries(collect_list(struct(unit_type, {definition})))"
    )
    return (
        descriptors.withColumn("registry", registry.scalar())
        .selectExpr(
            "* EXCEPT (registry)",
            """transform(descriptor.identifier_variables,
                variable -> try_element_at(registry, variable.unit_type)) AS identifier_units""",
            "try_element_at(registry, measure.unit_type) AS measure_unit",
        )
        .selectExpr(
            "*",
            "get(identifier_units, 0).id_type AS unit_id_type",
            "measure_unit.id_type AS value_id_type",
        )
    )


def plan_pseudonymization(descriptors: DataFrame) -> DataFrame:
    """Add `action`, the fields to pseudonymize, to each parsed descriptor from `with_unit_types`."""
    return descriptors.where("descriptor IS NOT NULL").selectExpr(
        "*",
        """CASE WHEN get(identifier_units, 0) IS NULL THEN 'unregistered'
            WHEN measure.unit_type IS NOT NULL AND measure_unit IS NULL THEN 'unregistered'
            WHEN unit_id_type IS NOT NULL AND value_id_type IS NOT NULL THEN 'both'
            WHEN unit_id_type IS NOT NULL THEN 'id'
            WHEN value_id_type IS NOT NULL THEN 'value'
            ELSE 'none' END AS action""",
    )
