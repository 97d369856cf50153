"""DataFrame-to-DataFrame building blocks.  Every operator is lazy and never
collects data-sized results to the driver."""
