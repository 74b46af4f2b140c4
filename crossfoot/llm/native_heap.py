"""Release the driver JVM's freed native memory to the operating system.

The JIT compiler and Spark's many short-lived threads allocate through the C allocator, which
retains freed memory. This accumulates over the hundreds of query plans in an iterative job. It is
not bounded by any heap setting, but still counts toward the container's memory limit.
"""

from __future__ import annotations

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaClass
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_INVOKE_PARAMETERS = (
    "javax.management.ObjectName",
    "java.lang.String",
    "[Ljava.lang.Object;",
    "[Ljava.lang.String;",
)


def trim_native_heap(spark: SparkSession) -> str | None:
    """Run the JVM's ``System.trim_native_heap`` and return its output, or None if unsupported."""
    jvm, lang = spark._jvm, spark._jvm.java.lang

    def to_java_array(element_type: JavaClass, *values: object) -> JavaArray:
        array = spark.sparkContext._gateway.new_array(element_type, len(values))
        for i, value in enumerate(values):
            array[i] = value
        return array

    # Py4J cannot access the MBean server's implementation class, so call through its interface.
    param_types = to_java_array(
        lang.Class, *map(lang.Class.forName, _INVOKE_PARAMETERS)
    )
    invoke = lang.Class.forName("javax.management.MBeanServer").getMethod(
        "invoke", param_types
    )
    mbean_server = lang.management.ManagementFactory.getPlatformMBeanServer()
    mbean_name = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments = to_java_array(
        lang.Object, mbean_name, "systemTrimNativeHeap", None, None
    )
    try:
        return invoke.invoke(mbean_server, arguments)
    except Py4JJavaError:
        return None
