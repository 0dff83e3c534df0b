"""Transformations for typed views, warehouse tables, dashboards and alert reports. Callers write the results."""
