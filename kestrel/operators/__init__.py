"""Pure DataFrame -> DataFrame transforms: categorise, activity, reports, logs, market bars and audits."""
