"""DataFrame operators: cleaning, demand, features, model, evaluation, schedule,
rollups, re-planning, alerts, adjustments, items and sketches."""
