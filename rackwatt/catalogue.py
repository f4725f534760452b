"""Names of the measurements, tags and fields that the jobs read and write."""

# Tags that identify a server's location.
SITE_TAGS = ("country_code", "facility_id", "rack_id", "server_id")

# Fallback server id for instances missing from the inventory.
UNKNOWN_SERVER = "unknown_server"

# Standard fields of the "server" measurement, shared by several jobs.
SERVER_WATTS = "server_energy_consumption_watts"
CPU_WATTS = "cpu_energy_consumption_watts"
DRAM_WATTS = "dram_energy_consumption_watts"
GPU_WATTS = "gpu_energy_consumption_watts"
SERVER_KWH = "server_energy_consumption_kwh"
SERVER_FAN_RPM = "server_fan_speed_rpm"
CPU_BUSY = "cpu_busy_fraction"

# Exporter measurements.
POWER_GAUGE = "ipmi_dcmi_power_consumption_watts"
FAN_GAUGE = "ipmi_fan_speed_rpm"
CPU_SECONDS = "node_cpu_seconds_total"

# Per-device exporter counters, mapped to the standard fields that store their deltas.
NETWORK_COUNTERS = {
    "node_network_transmit_bytes_total": "network_transmit_bytes",
    "node_network_receive_bytes_total": "network_receive_bytes",
    "node_network_transmit_packets_total": "network_transmit_packets",
    "node_network_receive_packets_total": "network_receive_packets",
}
DISK_COUNTERS = {
    "node_disk_read_bytes_total": "io_bytes_read",
    "node_disk_written_bytes_total": "io_bytes_written",
    "node_disk_reads_completed_total": "io_reads",
    "node_disk_writes_completed_total": "io_writes",
}
DEVICE_COUNTERS = NETWORK_COUNTERS | DISK_COUNTERS

# Tags that form the series key of each keyed exporter measurement.
KEY_TAGS = {
    POWER_GAUGE: ("instance",),
    **dict.fromkeys(DEVICE_COUNTERS, ("instance", "device")),
    CPU_SECONDS: ("instance", "cpu", "mode"),
}

# Names of the power readings reported by the host probes.
POWER_SENSOR = "instantaneous_power_reading"
PACKAGE_POWER = "current_power_consumption_watts"
DRAM_POWER = "current_dram_power_consumption_watts"

# Facility meters: item key (without the facility prefix) -> field of the "facility" measurement.
METER_FIELDS = {
    "Heat_Pump_Power": "heatpump_avg_watts",
    "Office_Power": "office_avg_watts",
    "Generators_Power": "total_generator_avg_watts",
    "Total_Grid_Power": "grid_transformers_avg_watts",
    "Power_PV": "onsite_renewable_energy_avg_watts",
    "Total_IT_Power_Basic_Res": "it_power_usage_level1_avg_watts",
    "Total_IT_Power_Intermediate_Res": "it_power_usage_level2_avg_watts",
    "PUE_Basic_Res": "pue_1_ratio",
    "PUE_Intermediate_Res": "pue_2_ratio",
}

# Grid feeds: feed name -> (source JSON property, field of the "facility" measurement).
GRID_GRAMS = "grid_emission_factor_grams"
GRID_RENEWABLE = "grid_renewable_percentage"
GRID_FEEDS = {
    "carbon-intensity": ("carbonIntensity", GRID_GRAMS),
    "power-breakdown": ("renewablePercentage", GRID_RENEWABLE),
}

# Regex that extracts the pod id from a cgroup path, and the pod label that identifies the tenant.
POD_SCOPE_PATTERN = "cri-containerd-([^.]*).scope"
NAMESPACE_LABEL = "io.kubernetes.pod.namespace"

# Agent polling interval and gap limit. Samples a day or more apart do not form an interval.
POLL_SECONDS = 30
MAX_GAP_SECONDS = 86400
