"""DataFrame operators, grouped by stage: features, scoring, reports, advice,
sketches, planning, models and explanations."""
