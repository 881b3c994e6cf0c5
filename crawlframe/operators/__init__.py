"""DataFrame transformations. Those that loop, or that measure their input first, run jobs when they are called."""
