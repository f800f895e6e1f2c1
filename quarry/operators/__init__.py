"""Reusable DataFrame compositions: ranking, cell tables, warehouse tables, graph search."""
