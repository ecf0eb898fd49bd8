"""Utilities for keeping a long-running application within its container's memory limit."""

from __future__ import annotations

from pyspark.sql import SparkSession

_DIAGNOSTIC_COMMAND_MBEAN = "com.sun.management:type=DiagnosticCommand"
_TRIM_OPERATION = "systemTrimNativeHeap"


def trim_native_heap(spark: SparkSession) -> bool:
    """Release native memory freed by the driver JVM back to the operating system.

    After each pipeline stage, the C allocator retains tens of megabytes of off-heap memory that the
    heap limit does not cover. Does nothing and returns False if the JVM lacks the trim command.
    """
    management = spark._jvm.javax.management
    server = spark._jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # The server's implementation class is closed to reflection, so call it through its interface.
    interface = management.MBeanServerConnection._java_lang_class
    methods = {method.getName(): method for method in interface.getMethods()}

    def call_server(method_name: str, *args: object):
        java_args = spark._jvm.java.util.ArrayList(
            [management.ObjectName(_DIAGNOSTIC_COMMAND_MBEAN), *args]
        )
        return methods[method_name].invoke(server, java_args.toArray())

    operations = (
        call_server("getMBeanInfo").getOperations()
        if call_server("isRegistered")
        else ()
    )
    if is_supported := any(
        operation.getName() == _TRIM_OPERATION for operation in operations
    ):
        call_server("invoke", _TRIM_OPERATION, None, None)
    return is_supported
