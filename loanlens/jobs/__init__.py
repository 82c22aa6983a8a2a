"""Jobs that modify warehouse tables. ``Warehouse.run`` commits each atomically and exactly once."""
