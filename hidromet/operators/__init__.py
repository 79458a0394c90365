"""DataFrame -> DataFrame transforms over staged records and warehouse tables."""
