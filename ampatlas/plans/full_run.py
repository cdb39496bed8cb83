"""Run the study end to end as a single resumable job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ampatlas.operators.quality import count_stage_rows
from ampatlas.plans.expansion import export_stations
from ampatlas.plans.study import Study
from ampatlas.schemas import SCHEMAS
from ampatlas.sources.tables import check_schema
from ampatlas.storage.scratch import new_scratch_path

STAGES = (
    Study.located_assets,
    Study.cleaned_records,
    Study.supply,
    Study.clean_sessions,
    Study.session_calendar,
    Study.pressure,
    Study.population_coverage,
    Study.land_cover,
    Study.nearest_roads,
    Study.typologies,
    Study.expansion,
    Study.context,
)


def full_study_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Materialise every stage from the raw tables, write the final exports, and return row counts per stage.

    A stage is complete once it is written and its key is validated. A rerun with the same ``output_dir``
    skips completed stages whose inputs are unchanged and recomputes the rest.
    """
    study = Study(
        spark, data_dir, output_dir or new_scratch_path(spark, "study"), **settings
    )
    input_tables = sorted(
        {name for stage in STAGES for name in stage.depends_on if name in SCHEMAS}
    )
    study.side_by_side(
        *(partial(check_schema, spark, data_dir, name) for name in input_tables)
    )
    stage_outputs = study.side_by_side(*STAGES)
    study.side_by_side(
        partial(export_stations, study, study.expansion),
        partial(
            study.export,
            station_context=study.context,
            population_coverage=study.population_coverage,
        ),
    )
    return count_stage_rows(
        {stage.name: df for stage, df in zip(STAGES, stage_outputs)}
    )
