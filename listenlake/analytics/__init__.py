"""Reports on episodes, listeners and listening flows, built on the warehouse's models."""
