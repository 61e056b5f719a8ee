"""Jobs that write and maintain warehouse tables. Each is safe to rerun after an interruption."""
