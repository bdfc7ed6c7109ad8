"""Jobs that write the lake layers, and the pipeline that orchestrates them."""
