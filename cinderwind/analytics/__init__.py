"""Reports and derived datasets built from fire detections, station reports and the raw feeds."""
