"""The jobs as DataFrame transforms, one module per domain: ``markets``,
``films``, ``games``, ``tweets``, ``sentiment``, ``mentions`` and ``model``.
Each module also holds DuckDB SQL constants stating what its jobs return."""
